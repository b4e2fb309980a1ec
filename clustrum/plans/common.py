"""Shared preparation for the occupancy and traffic jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustrum.functions.columns import all_finite, canonical_text
from clustrum.operators.prepare import (
    OCCUPANCY_FEATURES, TRAFFIC_FEATURES, clean, global_stats, standardize_by,
    standardize_with, zcols)

TEST_SPLITS = ("test1", "test2")
TRAIN = "train"
Z = zcols(OCCUPANCY_FEATURES)


def occupancy_rows(readings: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Valid readings, one per id: ``id``, ``split``, the features and the ``extra`` columns.

    Nothing else is read or shuffled.  Rows sharing an id are exact copies
    of each other, so a hash distinct removes them.  ``room`` is trimmed
    and upper-cased.
    """
    rows = clean(readings.select("id", "split", *OCCUPANCY_FEATURES, *extra), OCCUPANCY_FEATURES, "id")
    return rows.withColumn("room", canonical_text("room")) if "room" in extra else rows


def scale_occupancy(rows: DataFrame, scaling: str = "split") -> DataFrame:
    """Add ``z_<feature>`` columns to the rows of :func:`occupancy_rows`.

    ``scaling="split"`` z-scores each split with its own statistics, as the
    occupancy evaluation does for each of its files; ``"train"`` uses the
    training split's statistics for every row.
    """
    if scaling == "split":
        return standardize_by(rows, OCCUPANCY_FEATURES, "split")
    if scaling == "train":
        stats = global_stats(rows.where(F.col("split") == TRAIN), OCCUPANCY_FEATURES)
        return standardize_with(rows, stats, OCCUPANCY_FEATURES)
    raise ValueError("scaling must be 'split' or 'train'")


def occupancy_scaled(readings: DataFrame, scaling: str = "split", extra: Sequence[str] = ()) -> DataFrame:
    """Valid readings with ``z_<feature>`` columns; see :func:`scale_occupancy`."""
    return scale_occupancy(occupancy_rows(readings, extra), scaling)


def traffic_rows(reports: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Usable traffic reports, one per (report_id, ts), with their measures and ``extra`` columns.

    A report is usable when its three measures are present and its status,
    trimmed and upper-cased, is ``OK``.  A re-sent report keeps the copy
    with the lowest ``reading_id``; the choice is a hash aggregation with
    map-side partial minima, so it never sorts a segment's reports.
    """
    ok = reports.where(all_finite(TRAFFIC_FEATURES) & (canonical_text("status") == "OK"))
    other = [*TRAFFIC_FEATURES, *extra]
    kept = ok.groupBy("report_id", "ts").agg(
        F.min(F.struct("reading_id", *other)).alias("r"))
    return kept.select("r.reading_id", "report_id", "ts", *[f"r.{c}" for c in other])


def traffic_features_double(df: DataFrame) -> DataFrame:
    return df.withColumns({f: F.col(f).cast("double") for f in TRAFFIC_FEATURES})
