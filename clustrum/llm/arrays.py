"""Array views of text columns inside Arrow batches.

The text operators that run Python on the executors work on whole batches:
a block is the UTF-8 bytes of many documents in one array, with the bounds
of each document.  Hashes of all words or of all byte strings of a given
length then cost a few array passes, whatever the number of documents.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on at once; a longer document is a block of its own.
#: Several arrays with eight bytes for each of them are held meanwhile, in every Python worker.
BLOCK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Bytes that belong to words: letters, digits and all parts of other characters.
WORD_BYTE = np.zeros(256, bool)
WORD_BYTE[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def release_memory() -> None:
    """Give memory back to the system: Python workers live on after a task and share the executor's memory.

    That includes the tables of powers, which are as long as the longest
    document so far and quickly made again.
    """
    _tables.clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield ``(rows, data, bounds)`` for slices of bounded size.

    ``data[bounds[i]:bounds[i + 1]]`` are the UTF-8 bytes of row ``i``; a
    null text has none.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary())
        if texts.null_count:
            texts = texts.fill_null(b"")
        _, offsets, values = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(values, np.uint8) if values else np.empty(0, np.uint8)
        start = 0
        while start < len(texts):
            stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
            stop = min(max(stop, start + 1), len(texts))
            low, high = offsets[start], offsets[stop]
            yield batch.slice(start, stop - start), data[low:high], offsets[start:stop + 1] - low
            start = stop
    release_memory()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(1)
def _byte_codes() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


_tables: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2^64 for i below n, kept and doubled as needed."""
    table = _tables.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, BLOCK_BYTES + 64), base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        _tables[base] = table
    return table[:n]


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums, from which the hash of any substring follows."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_codes()[data] * _powers(_BASE, len(data)), out=sums[1:])
    return sums


def hash_spans(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the substrings ``[starts, ends)``; equal strings get equal hashes."""
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(sums))[starts])


def hash_windows(sums: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` bytes from each position on (none where fewer are left)."""
    n = len(sums) - width
    if n <= 0:
        return np.empty(0, np.uint64)
    return mix((sums[width:] - sums[:n]) * _powers(_INVERSE, n))


def lower(data: np.ndarray) -> np.ndarray:
    """Lower-case the letters A-Z and the accented Latin-1 capitals of UTF-8 bytes."""
    out = data.copy()
    out[(data >= 65) & (data <= 90)] += 32
    if len(data) > 1:
        accented = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
        out[1:][accented] += 32
    return out


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lower-case the letters A-Z only."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def _letters(data: np.ndarray) -> np.ndarray:
    """Bytes of letters and digits: :data:`WORD_BYTE` without signs such as curly quotes, dashes and hard spaces."""
    inside = WORD_BYTE[data]
    lead = np.flatnonzero((data[:-1] == 0xC2) | (data[:-1] == 0xE2) | (data[:-1] == 0xE3))
    first, second = data[lead], data[lead + 1]
    latin = (first == 0xC2) & ~np.isin(second, [0xAA, 0xB5, 0xBA])  # U+0080 to U+00BF but for three letters
    general = (first == 0xE2) & (second <= 0x81) | (first == 0xE3) & (second == 0x80)  # U+2000 and U+3000 on
    for signs, length in ((latin, 2), (general, 3)):
        for i in range(length):
            at = lead[signs] + i
            inside[at[at < len(data)]] = False
    return inside


def word_spans(data: np.ndarray, bounds: np.ndarray,
               word_byte: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and row numbers of all words; no word crosses a row's bounds.

    Words are runs of letters and digits, or of the bytes marked in ``word_byte``.
    """
    inside = _letters(data) if word_byte is None else word_byte[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(bounds, starts, "right") - 1
