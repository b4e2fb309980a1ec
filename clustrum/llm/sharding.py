"""Cut a table into shards of nearly equal bytes with a histogram sort.

Rows are ordered by a hash of their text, then by id, so equal texts are
neighbours.  The shard boundaries in that order are found without sorting: a
histogram of exact bytes over ranges of the key shows in which range each
boundary lies, and only those ranges are counted again, 256 times finer, until
every boundary is within the tolerance.  A range is split inside a group of
equal texts only when no boundary beside the group is near enough, so a huge
group is spread over shards and others stay whole.  The rows are then
exchanged once, into sorted files whose rows are numbered from exact counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Largest distance of a boundary from its ideal place, as a share of one shard.
TOLERANCE = 0.01

_BITS = 8
_WIDTHS = (63, 64)


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text; none for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def _keys(text: str, key: str) -> dict[str, Column]:
    """A 63-bit hash of the text, and the id with its sign bit turned so that bits sort as numbers."""
    return {"_h": F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 1),
            "_d": F.coalesce(F.col(key).cast("long"), F.lit(0)).bitwiseXOR(F.lit(-(1 << 63)))}


@dataclass(frozen=True)
class _Range:
    """Keys whose leading bits equal ``prefix``: first of the hash, then of the id."""

    level: int  # 0: the hash is being refined; 1: the id, within one hash
    parent: int  # the whole hash, at level 1
    prefix: int
    bits: int

    def finer(self, cell: int) -> _Range:
        bits = min(_BITS, _WIDTHS[self.level] - self.bits)
        return _Range(self.level, self.parent, (self.prefix << bits) | cell, self.bits + bits)

    def holds(self) -> Column:
        col, width = ("_h", "_d")[self.level], _WIDTHS[self.level]
        here = F.lit(True) if not self.bits else (
            F.shiftrightunsigned(col, width - self.bits) == _signed(self.prefix))
        return here & (F.col("_h") == self.parent) if self.level else here

    def cell(self) -> Column:
        col, width = ("_h", "_d")[self.level], _WIDTHS[self.level]
        bits = min(_BITS, width - self.bits)
        return F.shiftrightunsigned(col, width - self.bits - bits).bitwiseAND((1 << bits) - 1)

    @property
    def whole(self) -> bool:
        return self.bits == _WIDTHS[self.level]

    def first_key(self) -> tuple[int, int]:
        """The least key of the range, as ``(hash, id)``."""
        low = self.prefix << (_WIDTHS[self.level] - self.bits)
        return (self.parent, low) if self.level else (low, 0)


def _signed(x: int) -> int:
    return x - (1 << 64) if x >= 1 << 63 else x


def find_boundaries(sized: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[tuple[int, int]]:
    """Keys at which shards 1, 2, ... begin, from histograms of ``size`` over ``_h`` and ``_d``."""
    total, found = None, {}
    open_ranges = {i: (_Range(0, 0, 0, 0), 0) for i in range(1, shards)}
    while open_ranges:
        ranges = sorted({r for r, _ in open_ranges.values()},
                        key=lambda r: (r.level, r.parent, r.prefix, r.bits))
        number, cell = F.lit(None).cast("int"), F.lit(None).cast("long")
        for i, r in enumerate(ranges):
            number, cell = F.when(r.holds(), i).otherwise(number), F.when(r.holds(), r.cell()).otherwise(cell)
        counts: dict[_Range, dict[int, tuple]] = {r: {} for r in ranges}
        for n, c, *cell_row in (
                sized.select(number.alias("n"), cell.alias("c"), "size", "_h").where("n is not null")
                .groupBy("n", "c")
                .agg(F.sum("size"), F.count("*"), F.min("_h"), F.max("_h")).collect()):
            counts[ranges[n]][c] = tuple(cell_row)
        if total is None:
            total = sum(size for size, *_ in counts[ranges[0]].values())
        slack = tolerance * total / shards
        for i, (r, below) in list(open_ranges.items()):
            goal = total * i / shards
            cells = sorted(counts[r].items())
            at = 0
            while at < len(cells) - 1 and below + cells[at][1][0] < goal:
                below += cells[at][1][0]
                at += 1
            if not cells:
                found[i] = r.first_key()
                del open_ranges[i]
                continue
            here, (size, n, least, greatest) = r.finer(cells[at][0]), cells[at][1]
            if not here.level and least == greatest:  # one text: nothing finer to see in its hash
                here = _Range(0, 0, least, _WIDTHS[0])
            indivisible = n == 1 or here.whole and here.level == 1
            if goal - below <= slack or indivisible and goal - below <= size / 2:
                found[i] = here.first_key()
            elif below + size - goal <= slack or indivisible:
                found[i] = _after(here)
            else:
                open_ranges[i] = (_Range(1, here.prefix, 0, 0) if here.whole else here, below)
                continue
            del open_ranges[i]
    return [found[i] for i in range(1, shards)]


def _after(r: _Range) -> tuple[int, int]:
    """The least key above the range."""
    high = (r.prefix + 1) << (_WIDTHS[r.level] - r.bits)
    if not r.level:
        return high, 0
    return (r.parent, high) if high < 1 << 64 else (r.parent + 1, 0)


def _at_or_above(boundary: tuple[int, int]) -> Column:
    h, d = boundary
    if h >= 1 << 63:
        return F.lit(False)
    low = -(1 << 63)  # turns the bits back into signed numbers, which Spark compares
    signed_id = F.col("_d").bitwiseXOR(F.lit(low))
    return (F.col("_h") > h) | ((F.col("_h") == h) & (signed_id >= _signed(d ^ (1 << 63))))


def write_shards(rows: DataFrame, folder: str, shards: int = 8, text: str = "text",
                 key: str = "doc_id", tolerance: float = TOLERANCE) -> DataFrame:
    """Write ``rows`` to ``folder`` in shards of equal size; return them with ``size, shard, slot``.

    A row's size is the UTF-8 bytes of its text plus 1, so a null text counts
    1.  Slots number the rows of a shard from 0 without gaps, in the order of
    the files.  All rows are kept, repeated ones too; ids may repeat or be
    null.  Only a single row larger than the tolerance can move a boundary
    further from its ideal place.  Columns called ``size``, ``shard`` or
    ``slot`` are replaced.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    rows = rows.drop("size", "shard", "slot")
    keyed = rows.withColumns(_keys(text, key) | {"size": text_bytes(F.col(text)) + 1})
    sized = keyed.select("_h", "_d", "size").checkpoint()
    boundaries = find_boundaries(sized, shards, tolerance)
    shard = F.lit(0)
    for b in boundaries:
        shard = shard + _at_or_above(b).cast("int")
    spark = rows.sparkSession
    parts = max(shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    (keyed.withColumn("shard", shard)
     .repartitionByRange(parts, "shard", "_h", key).sortWithinPartitions("shard", "_h", key)
     .withColumn("_at", F.monotonically_increasing_id())
     .drop("_h", "_d").write.parquet(folder))
    placed = spark.read.parquet(folder).withColumn("_part", F.shiftright("_at", 33))
    # One row for each file and shard: where its rows begin within the shard.
    runs = placed.groupBy("shard", "_part").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    before = F.sum("_n").over(Window.partitionBy("shard").orderBy("_part")) - F.col("_n")
    starts = runs.select("shard", "_part", (before - F.col("_first")).alias("_shift"))
    # Broadcasting is safe: there are at most as many rows as files and shards together.
    return (placed.join(F.broadcast(starts), ["shard", "_part"])
            .withColumn("slot", F.col("_at") + F.col("_shift")).drop("_part", "_at", "_shift"))
