"""Column expressions shared by the jobs.

Everything here builds native Spark expressions, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c) -> Column:
    """True when the value is non-null and neither NaN nor infinite."""
    c = col(c).cast("double")
    return (c.isNotNull() & ~F.isnan(c)
            & (c != F.lit(float("inf"))) & (c != F.lit(float("-inf"))))


def all_finite(cols: Sequence) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_finite(c)
    return cond


def canonical_text(c) -> Column:
    """Trimmed and upper-cased text, e.g. ``' hall-a '`` becomes ``'HALL-A'``."""
    return F.upper(F.trim(col(c)))


def zscore(x, mean, std) -> Column:
    """``(x - mean) / std``, or 0 when the deviation is 0 or undefined."""
    x, mean, std = col(x), col(mean) if not isinstance(mean, (int, float)) else F.lit(mean), \
        col(std) if not isinstance(std, (int, float)) else F.lit(std)
    return F.when(std.isNull() | (std == 0), F.lit(0.0)).otherwise((x - mean) / std)


def zscore_lit(x, mean: float | None, std: float | None) -> Column:
    """:func:`zscore` with driver-side statistics folded in as literals."""
    if std is None or std == 0 or mean is None:
        return F.lit(0.0)
    return (col(x).cast("double") - F.lit(float(mean))) / F.lit(float(std))


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / SECONDS_PER_DAY).cast("int"))


def utc_hour(ts) -> Column:
    """UTC hour of day (0-23), independent of the session time zone."""
    return F.floor(F.pmod(F.unix_seconds(col(ts)), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def utc_weekend(ts) -> Column:
    """True on Saturdays and Sundays (UTC).  Day 0 of the Unix epoch was a Thursday."""
    days = F.floor(F.unix_seconds(col(ts)) / SECONDS_PER_DAY)
    return F.pmod(days + 3, F.lit(7)) >= 5


def utc_datetime_text(ts) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a timestamp in UTC, whatever the session zone."""
    secs = F.unix_seconds(col(ts))
    sod = F.pmod(secs, F.lit(SECONDS_PER_DAY))
    day = F.date_from_unix_date(F.floor(secs / SECONDS_PER_DAY).cast("int"))

    def two(c):
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" "),
                    two(F.floor(sod / 3600)), F.lit(":"),
                    two(F.floor(F.pmod(sod, F.lit(3600)) / 60)), F.lit(":"),
                    two(F.pmod(sod, F.lit(60))))


def squared_distance(cols: Sequence, center: Sequence) -> Column:
    """Squared Euclidean distance from the row's features to a centre of numbers or columns."""
    total = None
    for c, v in zip(cols, center):
        d = col(c) - (v if isinstance(v, Column) else F.lit(float(v)))
        total = d * d if total is None else total + d * d
    return total


def nearest_center(cols: Sequence, centers: Sequence[Sequence]):
    """Index of the nearest centre (ties to the lowest index) and its squared distance.

    Distances are unrolled into plain arithmetic over literal centres, which
    keeps the assignment inside generated code for small k times d.
    """
    dists = [squared_distance(cols, c) for c in centers]
    if len(dists) == 1:
        return F.lit(0), dists[0]
    best = F.least(*dists)
    cluster = None
    for j in range(len(dists) - 1, -1, -1):
        cluster = F.lit(j) if cluster is None else F.when(dists[j] == best, F.lit(j)).otherwise(cluster)
    return cluster.cast("int"), best


def array_of(cols: Sequence) -> Column:
    return F.array(*[col(c).cast("double") for c in cols])
