"""Feature preparation: validity, de-duplication, assembly and z-scores.

Readings arrive with nulls, NaNs and exact repeated rows.  A reading is
usable when all of its features are finite; repeated rows (same key) are
kept once.  Z-scores use the sample deviation and map a zero or undefined
deviation to 0, as a standard scaler does.

Statistics are computed with one partial aggregation per group and joined
back with a size-checked broadcast; the per-row work is plain arithmetic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustrum.functions.columns import all_finite, is_finite, zscore, zscore_lit
from clustrum.session import join_small

#: Climate features of the occupancy readings, in vector order.
OCCUPANCY_FEATURES = ["Temperature", "Humidity", "Light", "CO2", "HumidityRatio"]

#: Road-sensor measures of the traffic reports, in vector order.
TRAFFIC_FEATURES = ["avgMeasuredTime", "avgSpeed", "vehicleCount"]


def valid_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rows whose features are all non-null and finite."""
    return df.where(all_finite(features))


def invalid_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rows with a null or non-finite feature, with a ``reason`` column."""
    reason = None
    for f in reversed(features):
        c = F.col(f)
        r = (F.when(c.isNull(), F.lit(f"null {f}"))
             .when(~is_finite(c), F.lit(f"non-finite {f}")))
        reason = r if reason is None else F.coalesce(r, reason)
    return df.where(~all_finite(features)).withColumn("reason", reason)


def distinct_by(df: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """Keep one row per key.  Used where rows sharing a key are exact copies."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.dropDuplicates(keys)


def clean(df: DataFrame, features: Sequence[str] = OCCUPANCY_FEATURES,
          key: str = "id", exact_copies: bool = True) -> DataFrame:
    """Valid rows, one per key.  The filter runs before the de-duplicating shuffle.

    When rows sharing a key are exact copies, a hash ``distinct`` over all
    columns removes them with map-side partial aggregation and no sort;
    otherwise one arbitrary row per key is kept.
    """
    valid = valid_rows(df, features)
    return valid.distinct() if exact_copies else distinct_by(valid, key)


def assemble(df: DataFrame, features: Sequence[str], out: str = "features",
             handle_invalid: str = "error") -> DataFrame:
    """Pack feature columns into one ``array<double>`` column, in order.

    ``handle_invalid="error"`` fails the job on a null feature, like a plain
    vector assembler; ``"skip"`` drops rows with a null or NaN feature.
    Infinities are kept in both modes.
    """
    packed = F.array(*[F.col(f).cast("double") for f in features])
    if handle_invalid == "skip":
        ok = F.lit(True)
        for f in features:
            ok = ok & F.col(f).isNotNull() & ~F.isnan(F.col(f).cast("double"))
        return df.where(ok).withColumn(out, packed)
    if handle_invalid != "error":
        raise ValueError("handle_invalid must be 'error' or 'skip'")
    bad = F.lit(False)
    for f in features:
        bad = bad | F.col(f).isNull() | F.isnan(F.col(f).cast("double"))
    return df.withColumn(
        out, F.when(bad, F.raise_error(F.lit("null or NaN feature; use handle_invalid='skip'")))
        .otherwise(packed))


def feature_stats(df: DataFrame, features: Sequence[str],
                  by: Sequence[str] | str | None = None) -> DataFrame:
    """Per group: ``n``, and ``mean_<f>`` and ``std_<f>`` (sample deviation) per feature."""
    by = [] if by is None else ([by] if isinstance(by, str) else list(by))
    aggs = [F.count(F.lit(1)).alias("n")]
    for f in features:
        aggs.append(F.avg(F.col(f).cast("double")).alias(f"mean_{f}"))
        aggs.append(F.stddev_samp(F.col(f).cast("double")).alias(f"std_{f}"))
    return df.groupBy(*by).agg(*aggs)


def global_stats(df: DataFrame, features: Sequence[str]) -> dict:
    """Means and sample deviations over the whole frame, as driver-side numbers."""
    row = feature_stats(df, features).first()
    return {"n": row["n"],
            "mean": [row[f"mean_{f}"] for f in features],
            "std": [row[f"std_{f}"] for f in features]}


def standardize_with(df: DataFrame, stats: dict, features: Sequence[str],
                     prefix: str = "z_") -> DataFrame:
    """Z-score with fixed statistics (from :func:`global_stats`)."""
    return df.withColumns({
        f"{prefix}{f}": zscore_lit(f, m, s)
        for f, m, s in zip(features, stats["mean"], stats["std"])})


def standardize_by(df: DataFrame, features: Sequence[str], by: Sequence[str] | str,
                   prefix: str = "z_", stats: DataFrame | None = None,
                   salt_key: str | None = None) -> DataFrame:
    """Z-score every group with its own statistics.

    The statistics table has one row per group; it is broadcast when small
    and shuffle-joined otherwise.
    """
    by = [by] if isinstance(by, str) else list(by)
    if stats is None:
        stats = feature_stats(df, features, by)
    joined = join_small(df, stats.drop("n"), by, salt_key=salt_key)
    out = joined.withColumns({
        f"{prefix}{f}": zscore(f, F.col(f"mean_{f}"), F.col(f"std_{f}")) for f in features})
    return out.drop(*[f"mean_{f}" for f in features], *[f"std_{f}" for f in features])


def zcols(features: Sequence[str], prefix: str = "z_") -> list[str]:
    return [f"{prefix}{f}" for f in features]
