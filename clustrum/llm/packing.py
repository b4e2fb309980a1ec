"""Pack documents into training sequences of a fixed number of tokens.

Every document is encoded and ended with an end id.  Whole windows of a long
document are sequences of their own; what remains of each document is put
together by minimum bin slack: starting from the longest remainder, dynamic
programming over a bitset of reachable sums finds the lengths that fill the
window closest to its capacity, and tracing the sums back gives how many of
each length to take.  Each task packs its own documents, so nothing is
shuffled; only its last sequences can stay partly empty.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from clustrum.llm.tokens import ID_BYTES, encoder

#: Remainders a task gathers before it packs them.
POOL = 10_000

#: Pieces per Arrow batch that leaves a task.
_BATCH = 10_000


def fill_window(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """Lengths, with their numbers, whose sum comes closest to ``capacity`` from below.

    ``counts`` says how many of each length there are.  The longest one is
    always taken, so that none is left for a time when little fits beside it.
    """
    order = sorted(counts, reverse=True)
    longest = order[0]
    room = capacity - longest
    mask = (1 << (room + 1)) - 1
    sums, steps = 1, []
    for length in order:
        left = min(counts[length] - (length == longest), room // length)
        part = 1
        while left > 0 and not sums >> room & 1:
            part = min(part, left)
            steps.append((sums, length, part))
            sums |= sums << (length * part) & mask
            left -= part
            part *= 2
        if sums >> room & 1:
            break
    rest = sums.bit_length() - 1
    taken = {longest: 1}
    for before, length, part in reversed(steps):
        if not before >> rest & 1:
            taken[length] = taken.get(length, 0) + part
            rest -= length * part
    return taken


def pack_lengths(pool: dict[int, list], window: int, final: bool) -> Iterator[list[tuple[int, object]]]:
    """Empty ``pool`` (pieces by length) into windows; keep what fills none unless ``final``."""
    counts = {length: len(pieces) for length, pieces in pool.items() if pieces}
    while counts:
        taken = fill_window(counts, window)
        if not final and sum(k * n for k, n in taken.items()) < window:
            return
        for _ in range(min(counts[k] // n for k, n in taken.items())):
            yield [(k, pool[k].pop()) for k, n in taken.items() for _ in range(n)]
        for k in taken:
            counts[k] = len(pool[k])
            if not counts[k]:
                del counts[k], pool[k]


def pack_documents(documents: DataFrame, vocabulary: str, window: int = 2048, end_id: int = 1,
                   key: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """Place the token ids of every document, ended by ``end_id``, in sequences of ``window`` ids.

    One row per piece: the document's ``key``, ``start`` (its ids before the
    piece), ``length``, ``ids_crc32`` (of the ids as little-endian unsigned
    32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` in that
    sequence; with ``with_ids`` also the ``ids``.  Null and empty texts are
    the end id alone.  Repeated rows are packed each for itself.  Other
    columns are left out.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    key_type = documents.schema[key].dataType
    schema = T.StructType([
        T.StructField(key, key_type), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType()),
        T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()),
        *([T.StructField("ids", T.ArrayType(T.IntegerType()))] if with_ids else [])])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow, ids_of = to_arrow_schema(schema), encoder(vocabulary)
        end = end_id.to_bytes(ID_BYTES, "little")
        sequence = TaskContext.get().partitionId() << 32
        rows, pool, waiting = [], {}, 0

        def piece(name, start: int, ids: bytes, doc_tokens: int) -> tuple:
            return name, start, len(ids) // ID_BYTES, zlib.crc32(ids), doc_tokens, ids if with_ids else None

        def place(pieces: list[tuple]) -> None:
            nonlocal sequence
            offset = 0
            for *facts, values in pieces:
                rows.append((*facts, sequence, offset, *([values] if with_ids else [])))
                offset += facts[2]
            sequence += 1

        def full() -> Iterator[pa.RecordBatch]:
            columns = list(zip(*rows))
            arrays = [pa.array(c, f.type) for c, f in zip(columns[:7], arrow)]
            if with_ids:
                ends = np.cumsum([0, *columns[2]], dtype=np.int32)
                values = pa.array(np.frombuffer(b"".join(columns[7]), np.int32))
                arrays.append(pa.ListArray.from_arrays(pa.array(ends), values).cast(arrow.field("ids").type))
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow)
            rows.clear()

        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = ids_of(value.as_py() or "") + end
                total = len(ids) // ID_BYTES
                whole = total - total % window
                for start in range(0, whole, window):
                    place([piece(name, start, ids[start * ID_BYTES:(start + window) * ID_BYTES], total)])
                if whole < total:
                    pool.setdefault(total - whole, []).append(
                        piece(name, whole, ids[whole * ID_BYTES:], total))
                    waiting += 1
                if waiting >= POOL:
                    for taken in pack_lengths(pool, window, final=False):
                        place([p for _, p in taken])
                    waiting = sum(map(len, pool.values()))
                if len(rows) >= _BATCH:
                    yield from full()
        for taken in pack_lengths(pool, window, final=True):
            place([p for _, p in taken])
            if len(rows) >= _BATCH:
                yield from full()
        if rows:
            yield from full()
        ids_of.forget()

    return documents.select(key, text).mapInArrow(pack, schema)
