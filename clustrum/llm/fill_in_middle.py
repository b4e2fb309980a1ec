"""Rearrange documents so that a model learns to fill in a missing middle part.

A text is cut at two places into prefix, middle and suffix, and the middle is
moved to the end, behind markers.  Cuts fall only between *units*: a run of
ASCII letters is one unit, every other character is one of its own, so no word
and no UTF-8 sequence is broken.

The cuts of a whole batch are found at once on the bytes of all its texts,
eight bytes to a 64-bit word: arithmetic marks the last byte of every unit, the
marks of each word are counted, a search in the running count finds the word
that holds a wanted unit, and a multiplication finds the byte in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clustrum.llm.arrays import text_blocks

#: What stands before each part of a rearranged text.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_ONES = np.uint64(0x0101010101010101)
_TOPS = np.uint64(0x8080808080808080)
_LOW = np.uint64(0x7F7F7F7F7F7F7F7F)
_CASE = np.uint64(0x2020202020202020)
_ONE, _SEVEN, _EIGHT, _LAST = (np.uint64(n) for n in (1, 7, 8, 56))


class UnitIndex:
    """Counts and finds the units of texts that lie one after another in ``data``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        words = np.zeros(len(data) // 8 + 2, np.uint64)
        words.view(np.uint8)[:len(data)] = data
        plain = (words | _CASE) & _LOW
        # Adding to a 7-bit value carries into the byte's top bit from a known value on: 'a', then past 'z'.
        letter = (plain + _ONES * np.uint64(0x80 - 0x61)) & ~(plain + _ONES * np.uint64(0x80 - 0x7B)) & ~words & _TOPS
        inner = words & ~(words << _ONE) & _TOPS  # 10xxxxxx: within a character
        follows = np.uint64(0xFF) << _LAST
        next_letter, next_inner = letter >> _EIGHT, inner >> _EIGHT
        next_letter[:-1] |= (letter[1:] << _LAST) & follows
        next_inner[:-1] |= (inner[1:] << _LAST) & follows
        ends = ~next_inner & ~(letter & next_letter) & _TOPS
        last = bounds[1:][np.diff(bounds) > 0] - 1  # a text's end also ends its last unit
        np.bitwise_or.at(ends, last >> 3, np.uint64(0x80) << ((last & 7) * 8).astype(np.uint64))
        self._ends = ends >> _SEVEN
        self._before = np.r_[0, np.cumsum(np.bitwise_count(ends), dtype=np.int64)]
        self._first = self._rank(bounds[:-1])
        self._bounds = bounds
        self.count = self._rank(bounds[1:]) - self._first

    def _rank(self, at: np.ndarray) -> np.ndarray:
        """Units that end before each byte position."""
        below = (_ONE << ((at & 7) * 8).astype(np.uint64)) - _ONE
        return self._before[at >> 3] + np.bitwise_count(self._ends[at >> 3] & below)

    def end_of(self, units: np.ndarray) -> np.ndarray:
        """Byte position in ``data`` after the first ``units`` units of each text."""
        wanted = self._first + units
        word = np.searchsorted(self._before, wanted, "left") - 1
        word = np.maximum(word, 0)
        within = (wanted - self._before[word]).astype(np.uint64)
        running = self._ends[word] * _ONES  # byte i counts the marks of bytes 0 to i
        reached = ((running | _TOPS) - within * _ONES) & _TOPS
        found = word * 8 + 9 - np.bitwise_count(reached)
        return np.where(units == 0, self._bounds[:-1], found)


def _characters(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    seen = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
    return seen[ends] - seen[starts]


def _rearrange(plain_percent: int, suffix_first_percent: int):
    prefix, suffix, middle = (m.encode() for m in (PREFIX, SUFFIX, MIDDLE))

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_blocks(batches):
            units = UnitIndex(data, bounds)
            draw = [rows.column(f"h{i}").to_numpy() for i in range(1, 5)]
            cuts = np.sort([draw[0] % (units.count + 1), draw[1] % (units.count + 1)], axis=0)
            a, b = units.end_of(cuts[0]), units.end_of(cuts[1])
            chars = _characters(data, np.r_[bounds[:-1], a], np.r_[a, b]).reshape(2, -1)
            whole, forms, out = data.tobytes(), [], []
            for i, (low, high) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                text = whole[low:high]
                if (not text or draw[2][i] % 100 >= 100 - plain_percent
                        or prefix in text or suffix in text or middle in text):
                    forms.append("plain")
                    out.append(text)
                    continue
                head, mid, tail = whole[low:a[i]], whole[a[i]:b[i]], whole[b[i]:high]
                if draw[3][i] % 100 < suffix_first_percent:
                    forms.append("spm")
                    out.append(b"".join((suffix, tail, prefix, head, middle, mid)))
                else:
                    forms.append("psm")
                    out.append(b"".join((prefix, head, suffix, tail, middle, mid)))
            plain = np.array([f == "plain" for f in forms])
            yield pa.RecordBatch.from_arrays(
                [rows.column("key"), pa.array(units.count), pa.array(forms), *(pa.array(c, mask=plain) for c in chars),
                 pa.array(out, pa.binary())],
                names=["key", "n", "form", "prefix_chars", "middle_chars", "output"])

    return rearrange


def fill_in_middle(documents: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1,
                   plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Return ``key, n, form, prefix_chars, middle_chars, output`` for every document.

    ``n`` counts the text's units.  ``form`` is ``psm`` (prefix, suffix,
    middle), ``spm`` (suffix, prefix, middle) or ``plain``: left as it is, as
    ``plain_percent`` of the texts are, and all that are empty or hold a marker
    themselves.  The part lengths are in characters, null for plain texts.

    All choices follow from ``seed`` and the key, so a repeated run, a repeated
    row and a row in another partition are treated alike.  A null text counts
    as empty; a row with a null key is treated as having an empty key.  Other
    columns are left out.
    """
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"), digest.alias("digest"))
    draws = {f"h{i + 1}": F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)}
    key_type = rows.schema["key"].dataType.simpleString()
    found = rows.withColumns(draws).drop("digest").mapInArrow(
        _rearrange(plain_percent, suffix_first_percent),
        f"key {key_type}, n long, form string, prefix_chars long, middle_chars long, output binary")
    return found.withColumn("output", F.col("output").cast("string")).withColumnRenamed("key", key)


def restored_text(output: str | Column = "output", form: str | Column = "form") -> Column:
    """The original text of a rearranged one."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    front, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)
    body = front.substr(F.lit(len(PREFIX) + 1), F.length(front))
    return (F.when(form == "psm", F.concat(F.substring_index(body, SUFFIX, 1), middle,
                                           F.substring_index(front, SUFFIX, -1)))
            .when(form == "spm", F.concat(F.substring_index(front, PREFIX, -1), middle,
                                          F.substring_index(body, PREFIX, 1)))
            .otherwise(output))
