"""The usage log: projection to working columns, validation and quarantine."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcf.functions.dates import DAY_FORMAT, compact_day

# Checks a raw row must pass, in the order a failing row is labelled.
VALIDATION_ORDER = (
    "null_user",
    "null_item",
    "bad_day",
    "null_playtime",
    "null_opens",
    "negative_value",
)


def read_usage_log(
    raw: DataFrame,
    user: str = "onlyid",
    item: str = "packagename",
    playtime: str = "playtime_sum",
    opens: str = "open_number",
    day: str = "ymd",
    day_format: str = DAY_FORMAT,
    since=None,
) -> DataFrame:
    """Project a raw log to ``userid, itemid, playtime, opens, day``.

    Ids stay exactly as stored (case, spaces, NULLs).  ``day`` is parsed with
    ``day_format``; text that is not a real day in that form becomes NULL.

    ``since`` (a date) keeps only days on or after it.  For the compact format
    the bound is also applied to the raw text, where ``yyyyMMdd`` order is
    date order: that predicate reaches the Parquet scan (and prunes ``ymd``
    partitions), and it drops old rows before any date is parsed.
    """
    if since is not None:
        first = _dt.date.fromisoformat(str(since)) if not isinstance(since, _dt.date) else since
        if day_format == DAY_FORMAT:
            raw = raw.where(F.col(day) >= F.lit(first.strftime("%Y%m%d")))
        projected = read_usage_log(raw, user, item, playtime, opens, day, day_format)
        return projected.where(F.col("day") >= F.lit(first))
    return raw.select(
        F.col(user).alias("userid"),
        F.col(item).alias("itemid"),
        F.col(playtime).cast("long").alias("playtime"),
        F.col(opens).cast("long").alias("opens"),
        compact_day(day, day_format).alias("day"),
    )


def failed_check(raw: DataFrame) -> Column:
    """First validation check a raw ``play_log`` row fails, or NULL if valid."""
    day = compact_day("ymd")
    return (
        F.when(F.col("onlyid").isNull(), F.lit("null_user"))
        .when(F.col("packagename").isNull(), F.lit("null_item"))
        .when(day.isNull(), F.lit("bad_day"))
        .when(F.col("playtime_sum").isNull(), F.lit("null_playtime"))
        .when(F.col("open_number").isNull(), F.lit("null_opens"))
        .when((F.col("playtime_sum") < 0) | (F.col("open_number") < 0), F.lit("negative_value"))
    )


def classify_usage_log(raw: DataFrame) -> DataFrame:
    """Raw rows with ``reason`` (NULL when valid) and the parsed ``day``."""
    return raw.withColumn("reason", failed_check(raw)).withColumn("day", compact_day("ymd"))


def valid_usage(classified: DataFrame) -> DataFrame:
    """Typed working rows of the valid part of ``classify_usage_log``'s output."""
    return classified.where(F.col("reason").isNull()).select(
        F.col("onlyid").alias("userid"),
        F.col("packagename").alias("itemid"),
        F.col("playtime_sum").alias("playtime"),
        F.col("open_number").alias("opens"),
        "day",
        "ingest_ts",
    )
