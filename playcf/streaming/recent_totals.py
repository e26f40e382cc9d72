"""Recent totals per device and game, from daily sums kept as Spark's keyed state.

The stream's state holds one sum per device, game and day of the window.  An
arriving row changes only its own day, and the watermark drops a day once the
newest day of the log has moved past it, so totals follow the stream without
reading the log again.  The state lies in the stream's checkpoint and survives
restarts.

Sums that changed in a micro-batch replace those of the same device, game and day
in a partitioned table.  They are whole sums, not differences, so a replayed batch
writes the same rows.  Totals are what the table holds for the window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playcf.operators.filters import filter_playtime
from playcf.session import job_dir
from playcf.sinks.partitioned import PartitionedTable
from playcf.streaming.common import run_available
from playcf.streaming.ingest import tag_usage_rows, usage_stream

RECENT_DAYS = 10

DAY_SUMS = T.StructType(
    [
        T.StructField("userid", T.StringType()),
        T.StructField("itemid", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("playtime", T.LongType()),
        T.StructField("opens", T.LongType()),
    ]
)


def day_sums_stream(usage: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Changed sums per device, game and day of the last ``days`` days up to the newest one, from a stream of working usage rows.

    Games may be null, as a device's totals count usage of unknown games.  Rows of
    days before the window are ignored.
    """
    at = F.timestamp_seconds(F.unix_date("day").cast("long") * 86_400).alias("at")
    rows = filter_playtime(usage).where("userid is not null and day is not null").select("userid", "itemid", "playtime", "opens", at)
    sums = rows.withWatermark("at", f"{days} days").groupBy("userid", "itemid", "at").agg(
        F.sum(F.col("playtime").cast("long")).alias("playtime"), F.sum("opens").cast("long").alias("opens")
    )
    return sums.select("userid", "itemid", F.date_from_unix_date(F.floor(F.unix_seconds("at") / 86_400).cast("int")).alias("day"), "playtime", "opens")


def recent_totals(sums: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Totals per device and game over the last ``days`` days up to the newest one."""
    newest = sums.select(F.max("day")).scalar()
    recent = sums.where(F.col("day") > F.date_sub(newest, days))
    return recent.groupBy("userid", "itemid").agg(F.sum("playtime").alias("playtime"), F.sum("opens").alias("opens"))


def streaming_recent_totals(
    spark: SparkSession,
    source_dir: str,
    days: int = RECENT_DAYS,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Follow the usage log over all available input; return the totals per device and game."""
    work = work_dir or job_dir(spark, "streaming_recent_totals")
    table = PartitionedTable(spark, f"{work}/sums", DAY_SUMS, "userid")

    def write(batch: DataFrame, batch_id: int) -> None:
        changes = f"{work}/changes/batch={batch_id:09d}"
        batch.write.mode("overwrite").parquet(changes)
        new = spark.read.schema(DAY_SUMS).parquet(changes)
        newest = new.agg(F.max("day")).first()[0]
        if newest is None:
            return
        passed = F.date_sub(F.lit(newest), days)
        same = [F.col(f"stored.{c}").eqNullSafe(F.col(f"new.{c}")) for c in ("userid", "itemid", "day")]
        table.update(
            table.parts_of(new),
            lambda stored: stored.alias("stored").join(new.alias("new"), same, "left_anti").unionByName(new).where(F.col("day") > passed),
        )

    rows = tag_usage_rows(usage_stream(spark, source_dir, max_files_per_trigger))
    usage = rows.select("day", F.col("onlyid").alias("userid"), F.col("packagename").alias("itemid"), F.col("playtime_sum").alias("playtime"), F.col("open_number").alias("opens"))
    run_available(day_sums_stream(usage, days).writeStream.outputMode("update").foreachBatch(write), f"{work}/checkpoint")
    return recent_totals(table.read(), days)
