"""Remove byte strings that an earlier document already has, by prefix doubling.

Prefix doubling finds repeated strings by ranking all positions by a short
prefix, then by pairs of ranks at growing offsets; a position whose rank is
unique drops out.  Three things make it affordable on a whole corpus:

* Positions are thinned out by their content.  Of the half-length strings
  ("anchors") inside a window of full length, the one with the least hash stands
  for the window.  Equal windows have equal anchors at equal places, and about
  one position in thirteen is an anchor.
* In the first round, anchors that occur in a single document drop out.  Ranks
  are hashes, exchanged in packed ranges and sorted there.
* In the second round the anchors that are left bring the bytes of all windows
  they stand for.  Equal surroundings repeat as a whole; only where surroundings
  differ are the windows ranked one by one.

Before each exchange a task settles what it can among its own documents, so a
string that a third of all documents share is sent once per block of texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustrum.llm.arrays import hash_windows, mix, prefix_hash, text_blocks
from clustrum.llm.exchange import key_groups, pack_texts, small_batches

#: Bytes of text whose anchors are ranked together in one task.
RANGE_BYTES = 1 << 23


def find_anchors(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The anchors of all windows of ``length`` bytes inside each row.

    Returns positions, hashes, rows, and the first and last start of the windows
    that each anchor stands for.
    """
    none = np.empty(0, np.int64)
    windows = len(data) - length + 1
    if windows <= 0:
        return none, none.astype(np.uint64), none, none, none
    width = length // 2
    span = length - width + 1
    grams = hash_windows(prefix_hash(np.r_[data, np.uint8(0)]), width)
    best, at, reach = grams, np.zeros(len(grams), np.int16), 1
    while reach < span:  # the leftmost least hash among 1, 2, 4, ... anchors
        step = min(reach, span - reach)
        later = best[step:] < best[:-step]
        at = np.where(later, at[step:] + np.int16(step), at[:-step])
        best = np.where(later, best[step:], best[:-step])
        reach += step
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:windows]
    start = np.flatnonzero(np.arange(length, windows + length) <= bounds[row + 1])
    if not len(start):
        return none, none.astype(np.uint64), none, none, none
    anchor, row = start + at[start], row[start]
    first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    last = np.r_[first[1:], len(start)] - 1
    return anchor[first], grams[anchor[first]], row[first], start[first], start[last]


def _rank_least(doc: np.ndarray, *ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry: the least document with the same ranks, and the greatest one."""
    if not len(doc):
        return doc, doc
    order = np.lexsort((doc, *ranks))
    new = np.zeros(len(order), bool)
    new[:1] = True
    for r in ranks:
        new[1:] |= r[order][1:] != r[order][:-1]
    group = np.cumsum(new) - 1
    begin = np.flatnonzero(new)
    end = np.r_[begin[1:], len(order)] - 1
    least, greatest = np.empty_like(doc), np.empty_like(doc)
    least[order], greatest[order] = doc[order][begin][group], doc[order][end][group]
    return least, greatest


def _by_document(doc: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Values of each document, packed."""
    if not len(doc):
        return doc, []
    order = np.argsort(doc, kind="stable")
    doc, values = doc[order], values[order]
    cuts = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]])
    return doc[cuts], [v.tobytes() for v in np.split(values, cuts[1:])]


#: What tasks exchange: packed arrays for one range of hashes, or a finding about one document.
_PARCEL = "range int, doc_id long, found binary, docs binary, hashes binary, places binary, around binary"


#: An anchor's place in its text, and the first and last start of its windows from there.
_PLACE = np.dtype([("at", np.int32), ("first", np.int16), ("last", np.int16)])


def _parcels(ranges: int, docs, hashes, places, around, found_docs, found, short: bool = False) -> pa.RecordBatch:
    """Entries by the range of their hash, and findings by document, as one batch.

    ``short`` hashes are half as long: within one range they rarely clash, and
    where the next round compares again, a clash costs time only.
    """
    target = (mix(hashes) % np.uint64(ranges)).astype(np.int64)
    order = np.argsort(target, kind="stable")
    cuts = np.searchsorted(target[order], np.arange(ranges + 1))
    full = np.flatnonzero(np.diff(cuts))
    parts = [order[cuts[i]:cuts[i + 1]] for i in full]
    passed = (mix(found_docs.astype(np.uint64)) % np.uint64(ranges)).astype(np.int64)

    def column(values, kind, pack=bytes) -> pa.Array:
        return pa.array([*([pack(values[p].tobytes()) for p in parts] if values is not None else [None] * len(parts)),
                         *[None] * len(found)], kind)

    return pa.RecordBatch.from_arrays(
        [pa.array([*full.tolist(), *passed.tolist()], pa.int32()),
         pa.array([*[None] * len(parts), *found_docs.tolist()], pa.int64()),
         pa.array([*[None] * len(parts), *found], pa.binary()),
         column(docs, pa.binary()), column(hashes.astype(np.uint32) if short else hashes, pa.binary()), column(places, pa.binary()),
         column(around, pa.binary(), zstandard.ZstdCompressor(level=3).compress)], names=[c.split()[0] for c in _PARCEL.split(", ")])


def _joined(parcels: pa.Table, name: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(p for p in parcels[name].to_pylist() if p is not None), kind)


#: Findings for one range of documents, as packed arrays.
_FOUND = "range int, docs binary, found binary"


def _findings(parcels: pa.Table, ranges: int, docs: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """Findings of a range together with those that were only passed on, packed by range of their document."""
    passed = parcels.filter(parcels["doc_id"].is_valid())
    found = [np.frombuffer(f, np.int32).reshape(-1, values.shape[1]) for f in passed["found"].to_pylist()]
    docs = np.r_[np.repeat(passed["doc_id"].to_numpy(), [len(f) for f in found]), docs]
    values = np.concatenate([*found, values])
    target = (mix(docs.astype(np.uint64)) % np.uint64(ranges)).astype(np.int64)
    order = np.lexsort((docs, target))
    full, begin = np.unique(target[order], return_index=True)
    parts = np.split(order, begin[1:]) if len(full) else []
    return pa.RecordBatch.from_arrays(
        [pa.array(full.astype(np.int32)), *(pa.array([v[p].tobytes() for p in parts], pa.binary()) for v in (docs, values))],
        names=["range", "docs", "found"])


def _of_documents(width: int):
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per document with all its findings, ``width`` numbers each."""
        for parcels in key_groups(batches, ["range"]):
            docs, found = _joined(parcels, "docs", np.int64), _joined(parcels, "found", np.int32).reshape(-1, width)
            docs, found = _by_document(docs, found)
            yield pa.RecordBatch.from_arrays([pa.array(docs), pa.array(found, pa.binary())], names=["doc_id", "found"])

    return gather


def _first_round(length: int, ranges: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_blocks(batches, "text"):
            at, code, row, _, _ = find_anchors(data, bounds, length)
            doc = rows.column("doc_id").to_numpy()[row]
            place = (at - bounds[row]).astype(np.int32)
            least, greatest = _rank_least(doc, code)
            several = least != greatest
            # One entry per hash and block; a negative place says that no answer is needed.
            once = np.zeros(len(code), bool)
            once[np.unique(code, return_index=True)[1]] = True
            yield _parcels(ranges, doc[once], code[once], np.where(several, -1, place)[once].astype(np.int32), None,
                           *_by_document(doc[several], place[several]), short=True)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parcels in key_groups(batches, ["range"]):
            doc, code = _joined(parcels, "docs", np.int64), _joined(parcels, "hashes", np.uint32)
            place = _joined(parcels, "places", np.int32)
            order = np.argsort(code)
            same = code[order][1:] == code[order][:-1]
            shared = np.zeros(len(code), bool)
            shared[order[1:]] |= same
            shared[order[:-1]] |= same
            shared &= place >= 0
            yield _findings(parcels, ranges, doc[shared], place[shared][:, None])

    return send, rank


def _second_round(length: int, ranges: int):
    width = length // 2
    side = length - width  # bytes before an anchor that its windows can reach
    reach = side + length

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in small_batches(batches):
            texts = pa.array([unpack(p) for p in batch.column("packed").to_pylist()], pa.large_binary())
            whole = pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("found"), texts],
                                               names=["doc_id", "found", "text"])
            for rows, data, bounds in text_blocks([whole], "text"):
                at, code, row, first, last = find_anchors(data, bounds, length)
                place = [np.frombuffer(f, np.int32) for f in rows.column("found").to_pylist()]
                shared = np.concatenate([p + b for p, b in zip(place, bounds)]) if place else np.empty(0, int)
                # An anchor may stand in its document again: all places with its hash take part.
                of = row * 0 + mix(code + row.astype(np.uint64))
                use = np.isin(of, of[np.searchsorted(at, np.sort(shared))]) if len(shared) else np.zeros(len(at), bool)
                at, code, row, first, last = (x[use] for x in (at, code, row, first, last))
                if not len(at):
                    continue
                doc = rows.column("doc_id").to_numpy()[row]
                padded = np.r_[np.zeros(side, np.uint8), data, np.zeros(reach, np.uint8)]
                around = np.lib.stride_tricks.sliding_window_view(padded, reach)[at].copy()
                column = np.arange(reach) - side
                around[(column < (first - at)[:, None]) | (column >= (last + length - at)[:, None])] = 0
                around = np.delete(around, np.s_[side:side + width], axis=1)  # the anchor's own bytes
                least, _ = _rank_least(doc, code, _row_hash(around, first - at, last - at))
                again = doc > least
                begin = first - bounds[row]
                spans = np.column_stack([begin, last + length - bounds[row]]).astype(np.int32)
                places = np.zeros(len(at), _PLACE)
                places["at"], places["first"], places["last"] = at - bounds[row], first - at, last - at
                yield _parcels(ranges, doc[~again], code[~again], places[~again], around[~again],
                               *_by_document(doc[again], spans[again]))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for parcels in key_groups(batches, ["range"]):
            doc, code = _joined(parcels, "docs", np.int64), _joined(parcels, "hashes", np.uint64)
            places = _joined(parcels, "places", _PLACE)
            at, first, last = (places[name].astype(np.int32) for name in ("at", "first", "last"))
            around = np.frombuffer(b"".join(unpack(p) for p in parcels["around"].to_pylist() if p is not None), np.uint8)
            around = around.reshape(-1, reach - width)
            surroundings = _row_hash(around, first, last)
            least, _ = _rank_least(doc, code, surroundings)
            again = doc > least
            docs, spans = [doc[again]], [np.column_stack([at + first, at + last + length])[again]]
            # First documents with their surroundings: other ones may share some of the windows.
            low, high = _rank_least(surroundings, code)
            left = np.flatnonzero(~again & (low != high))
            for offset in range(-side, 1):
                use = left[(first[left] <= offset) & (offset <= last[left])]
                window = _row_hash(around[use, side + offset:side + offset + length - width])
                least, _ = _rank_least(doc[use], code[use], window)
                use = use[doc[use] > least]
                docs.append(doc[use])
                spans.append(np.column_stack([at[use] + offset, at[use] + offset + length]))
            yield _findings(parcels, ranges, np.concatenate(docs), np.concatenate(spans).astype(np.int32))

    return send, rank


def _row_hash(values: np.ndarray, *more: np.ndarray) -> np.ndarray:
    """A hash of each row of a byte matrix, and of further numbers."""
    out = np.zeros(len(values), np.uint64)
    wide = np.zeros((len(values), -(-values.shape[1] // 8) * 8), np.uint8)
    wide[:, :values.shape[1]] = values
    for column in [*wide.view(np.uint64).T, *more]:
        out = mix(out + column.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    return out


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in small_batches(batches):
        kept, removed, runs, sizes = [], [], [], []
        for packed, found in zip(batch.column("packed").to_pylist(), batch.column("found").to_pylist()):
            data = np.frombuffer(unpack(packed), np.uint8)
            edge = np.zeros(len(data) + 1, np.int64)
            for begin, end in np.frombuffer(found or b"", np.int32).reshape(-1, 2):
                edge[begin] += 1
                edge[end] -= 1
            gone = np.cumsum(edge[:-1]) > 0
            sizes.append(len(data))
            removed.append(int(gone.sum()))
            runs.append(int((gone & ~np.r_[False, gone[:-1]]).sum()) if len(gone) else 0)
            kept.append(data[~gone].tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *[pa.array(x, pa.int64()) for x in (sizes, removed, runs)],
             pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(documents: DataFrame, length: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``key, n_bytes, n_removed, n_spans, kept`` for every document.

    A byte is removed when a string of ``length`` bytes that covers it also
    starts in a document with a smaller key; all strings are judged on the
    input.  ``kept`` are the other bytes, in order: a cut can fall inside a
    character.  ``n_spans`` counts the removed runs.  Null texts are empty,
    texts shorter than ``length`` stay whole, and strings that repeat only
    within one document stay.  Keys must be unique integers; other columns are
    left out.
    """
    if not 8 <= length <= 1000:
        raise ValueError("length must be from 8 to 1000 bytes")
    spark = documents.sparkSession
    documents = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // RANGE_BYTES))
    packed = pack_texts(documents).where("doc_id is not null")  # both joins below share one exchange

    def exchange(parcels: DataFrame, rank, width: int) -> DataFrame:
        def by_range(rows: DataFrame) -> DataFrame:
            return rows.repartition(ranges, "range").sortWithinPartitions("range")

        return by_range(by_range(parcels).mapInArrow(rank, _FOUND)).mapInArrow(
            _of_documents(width), "doc_id long, found binary")

    send, rank = _first_round(length, ranges)
    shared = exchange(documents.mapInArrow(send, _PARCEL), rank, 1)
    send, rank = _second_round(length, ranges)
    spans = exchange(packed.join(shared, "doc_id").mapInArrow(send, _PARCEL), rank, 2)
    cut = packed.join(spans, "doc_id", "left").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return cut.withColumnRenamed("doc_id", key)
