"""Jobs over the raw usage log: projection, windows, totals, shares, quality.

Each job takes ``(spark, source_dir)`` where ``source_dir`` holds
``play_log.parquet``, reads the log with its declared schema, and returns a
lazy DataFrame (or, for jobs that write tables, the written table read back).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playcf.operators import quality
from playcf.operators.filters import filter_lookback, filter_playtime
from playcf.operators.preferences import (
    prefs_open_share,
    prefs_time_open_share,
    usage_shares,
    user_item_totals,
    user_totals,
)
from playcf.plans.daily import DEFAULT_AS_OF, load_usage, usage_window
from playcf.session import job_dir
from playcf.sources.tables import read_play_log
from playcf.sources.usage_log import classify_usage_log, valid_usage


def usage_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The log projected to ``userid, itemid, playtime, opens, day``, repeats kept."""
    return load_usage(spark, source_dir)


def usage_lookback(
    spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, days: int = 60
) -> DataFrame:
    """Working rows from ``days`` days before ``as_of`` on, with no upper bound."""
    return filter_lookback(load_usage(spark, source_dir), as_of, days)


def usage_in_playtime_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Working rows with 60 < playtime < 3600."""
    return filter_playtime(load_usage(spark, source_dir))


def window_item_totals(
    spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, days: int = 60
) -> DataFrame:
    """Play time and opens per device and game over the window's in-bounds rows."""
    return user_item_totals(usage_window(load_usage(spark, source_dir), as_of, days))


def window_user_totals(
    spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, days: int = 60
) -> DataFrame:
    """Play time and opens per device over the window's in-bounds rows."""
    return user_totals(usage_window(load_usage(spark, source_dir), as_of, days))


def window_usage_shares(
    spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, days: int = 60
) -> DataFrame:
    """Each game's share of its device's play time and opens over the window."""
    return usage_shares(usage_window(load_usage(spark, source_dir), as_of, days))


def window_open_share_prefs(
    spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, days: int = 60
) -> DataFrame:
    """Open-share-squared preferences over the window."""
    return prefs_open_share(usage_window(load_usage(spark, source_dir), as_of, days))


def window_time_open_share_prefs(
    spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, days: int = 60
) -> DataFrame:
    """Play-time share times open share preferences over the window."""
    return prefs_time_open_share(usage_window(load_usage(spark, source_dir), as_of, days))


def load_usage_log(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Validate the raw log in one pass; keep valid rows by day, quarantine the rest.

    Writes one table partitioned by ``status`` (``valid`` or the first failed
    check) and ``day``, so a single scan of the source feeds both outputs and
    readers prune to the part they need.  The job fails unless valid plus
    quarantined rows equal the rows read.  Returns the valid rows.
    """
    work = work_dir or job_dir(spark, "load_usage_log")
    raw = read_play_log(spark, source_dir)
    classified = classify_usage_log(raw).withColumn(
        "status", F.coalesce(F.col("reason"), F.lit("valid"))
    )
    out = f"{work}/usage"
    classified.drop("reason").write.mode("overwrite").partitionBy("status", "day").parquet(out)
    written = spark.read.parquet(out)
    counts = {r["status"]: r["n"] for r in written.groupBy("status").agg(F.count("*").alias("n")).collect()}
    n_read = raw.count()
    if sum(counts.values()) != n_read:
        raise RuntimeError(f"usage log load lost rows: read {n_read}, wrote {counts}")
    valid = written.where(F.col("status") == "valid")
    return valid_usage(valid.withColumn("reason", F.lit(None).cast("string")))


def quarantined_usage(spark: SparkSession, load_dir: str) -> DataFrame:
    """The quarantined raw rows of a ``load_usage_log`` run, with their ``reason``."""
    written = spark.read.parquet(f"{load_dir}/usage")
    return written.where(F.col("status") != "valid").withColumnRenamed("status", "reason")


def usage_log_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows failing each data-quality rule and their share of the log."""
    return quality.usage_log_quality(read_play_log(spark, source_dir))


def dedupe_usage_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated and re-delivered rows collapsed to one record each."""
    return quality.dedupe_usage_log(read_play_log(spark, source_dir))


def device_id_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Devices logged under several spellings of one id."""
    return quality.device_id_variants(read_play_log(spark, source_dir))


def approx_item_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct devices per game, for dashboards."""
    return quality.approx_item_reach(read_play_log(spark, source_dir))
