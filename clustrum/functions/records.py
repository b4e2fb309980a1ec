"""Parsing of sensor text records into keyed feature vectors.

Record layout: ``key,date,f0,...,f4,label`` -- a numeric key, a skipped
date field, five features and a dropped last field.  Gateways quote the
key and date on some lines, pad some commas with spaces, and leave
``\\r`` line ends; headers, blank lines and junk appear too.

A line is *valid* when, after dropping one trailing ``\\n``, ``\\r\\n`` or
``\\r``, splitting on commas and trimming spaces, it has exactly 8 fields,
field 1 (unquoted) is an integer that fits in 64 bits, and fields 3-7 are
finite numbers.  Keys are cast from text to ``bigint`` directly, so keys
beyond 2^53 keep every digit.

All parsing is native column expressions (no regular expression except
the integer check of the short key field); fixed positions are extracted
with ``try_element_at`` rather than higher-order functions so they stay
in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clustrum.functions.columns import col, is_finite

#: Number of comma-separated fields in a sensor record.
RECORD_WIDTH = 8
#: Positions (1-based) of the five features inside a record.
FEATURE_FIELDS = (3, 4, 5, 6, 7)
#: Name of the key column in a header line.
HEADER_KEY = "id"

_INTEGER = r"^[+-]?[0-9]+$"


def number(text):
    """A decimal number, else null; a type suffix as in ``1d`` or ``2f`` makes none."""
    return F.when(~text.rlike(r"[A-Za-z]\s*$"), text.try_cast("double"))


def strip_line_end(value) -> Column:
    """Drop one trailing ``\\r\\n``, ``\\n`` or ``\\r`` (plain string functions, no regex)."""
    v = col(value)
    n = F.length(v)
    return (F.when(v.endswith("\r\n"), F.substring(v, F.lit(1), n - 2))
            .when(v.endswith("\n") | v.endswith("\r"), F.substring(v, F.lit(1), n - 1))
            .otherwise(v))


def unquote(c) -> Column:
    """Remove one pair of surrounding double quotes."""
    c = col(c)
    n = F.length(c)
    return F.when(c.startswith('"') & c.endswith('"') & (n >= 2),
                  F.substring(c, F.lit(2), n - 2)).otherwise(c)


def parse_records(df: DataFrame, value: str = "value") -> DataFrame:
    """Add the parsed record: ``id``, ``features``, ``valid``, ``reason`` and ``header``.

    The line is split once into a helper column and every field is read
    from it, so the split is not repeated per field; neither is the reading
    of a number, which several of the columns need.  ``reason`` is null
    for valid lines; otherwise ``header``, ``width``, ``key`` or ``feature``.
    """
    parts = df.withColumn("_parts", F.split(strip_line_end(value), ","))

    def field(i):
        return F.trim(F.try_element_at(F.col("_parts"), F.lit(i)))

    parts = parts.withColumn("_key", unquote(field(1)))
    key = F.when(F.col("_key").rlike(_INTEGER), F.col("_key").try_cast("bigint"))
    parts = parts.withColumns({f"_f{i}": number(field(i)) for i in FEATURE_FIELDS})
    feats = [F.col(f"_f{i}") for i in FEATURE_FIELDS]
    feats_ok = F.lit(True)
    for f in feats:
        feats_ok = feats_ok & is_finite(f)
    width_ok = F.size("_parts") == RECORD_WIDTH
    valid = width_ok & key.isNotNull() & feats_ok
    header = F.col("_key") == HEADER_KEY
    reason = (F.when(header, F.lit("header")).when(~width_ok, F.lit("width"))
              .when(key.isNull(), F.lit("key")).when(~feats_ok, F.lit("feature")))
    out = parts.withColumns({"valid": valid, "header": header, "reason": reason})
    out = out.withColumns({"id": F.when(F.col("valid"), key),
                           "features": F.when(F.col("valid"), F.array(*feats))})
    return out.drop("_parts", "_key", *[f"_f{i}" for i in FEATURE_FIELDS])


def positional_features(value) -> Column:
    """Features as a history reader takes them: all but the first two and the last field.

    Only a trailing ``\\r`` is dropped; the width is not checked.  Returns
    null unless there are at least 4 fields and every feature field is a
    finite number.
    """
    parts = F.transform(F.split(F.regexp_replace(col(value), r"\r\z", ""), ","),
                        lambda x: F.trim(x))
    n = F.size(parts)
    body = F.slice(parts, 3, F.greatest(n - 3, F.lit(0)))
    nums = F.transform(body, number)
    ok = (n >= 4) & F.forall(nums, lambda x: x.isNotNull() & ~F.isnan(x)
                             & (x != F.lit(float("inf"))) & (x != F.lit(float("-inf"))))
    return F.when(ok, nums)


def decode_utf8(value) -> Column:
    """Message bytes as text (invalid sequences become replacement characters)."""
    return col(value).cast("string")


def render_record(id_col, date_text, features, label) -> Column:
    """``id,date,f0,...,label`` without quotes or spaces; a null label renders empty."""
    parts = [col(id_col).cast("string"), col(date_text)]
    parts += [col(f).cast("string") for f in features]
    parts.append(F.coalesce(col(label).cast("string"), F.lit("")))
    return F.concat_ws(",", *parts)
