"""Continuous ingestion of the usage log.

The log is read as a stream with its declared schema.  Exact repeats (equal in
every column, ``ingest_ts`` included) are dropped: within a micro-batch, and
against the rows that earlier batches logged for the same ingest days.  Files may
arrive in any order; no watermark drops rows that are far behind.

A row is on time when its ``ymd`` is a real ``yyyyMMdd`` day and it landed
before midnight UTC two days after that day.  The log is partitioned by that: its
on-time rows are the target table, late and invalid ones the side table, with the
reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playcf.functions.dates import compact_day, ingest_deadline
from playcf.session import job_dir
from playcf.sources.schemas import PLAY_LOG
from playcf.sinks.snapshots import list_names
from playcf.streaming.common import batch_path, read_batches, read_stream, run_available

LATENESS_DAYS = 2

TARGET = T.StructType(PLAY_LOG.fields + [T.StructField("day", T.DateType())])
SIDE = T.StructType(TARGET.fields + [T.StructField("reason", T.StringType())])
LOG = T.StructType(SIDE.fields + [T.StructField("ingest_day", T.DateType()), T.StructField("on_time", T.BooleanType())])


def tag_usage_rows(rows: DataFrame, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Add ``day`` and ``reason``: NULL when on time, else ``bad_day`` or ``late``."""
    day = compact_day("ymd")
    return rows.withColumn("day", day).withColumn(
        "reason",
        F.when(F.col("day").isNull(), F.lit("bad_day")).when(
            F.col("ingest_ts") >= ingest_deadline("day", lateness_days), F.lit("late")
        ),
    )


def usage_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The usage log as a stream, repeats included."""
    return read_stream(spark, source_dir, "play_log", PLAY_LOG, max_files_per_trigger)


def log_new_rows(batch: DataFrame, log: str, batch_id: int) -> DataFrame:
    """Log the rows of a micro-batch that are new, tagged by ``tag_usage_rows``, and return them.

    Only earlier batches count as seen, so a replayed batch replaces its own
    attempt.  The batch's ingest days prune what is read of them.
    """
    spark = batch.sparkSession
    rows = tag_usage_rows(batch.dropDuplicates()).withColumns(
        {"ingest_day": F.to_date("ingest_ts"), "on_time": F.col("reason").isNull()}
    )
    if any(name.startswith("batch=") for name in list_names(spark, log)):
        days = [r[0] for r in batch.select(F.to_date("ingest_ts")).distinct().collect()]
        schema = T.StructType(LOG.fields + [T.StructField("batch", T.IntegerType())])
        seen = spark.read.schema(schema).parquet(log).where((F.col("batch") < batch_id) & F.col("ingest_day").isin(days)).alias("seen")
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"seen.{c}")) for c in PLAY_LOG.fieldNames()]
        rows = rows.alias("new").join(seen, same, "left_anti")
    rows.write.mode("overwrite").partitionBy("ingest_day", "on_time").parquet(batch_path(log, batch_id))
    return spark.read.schema(LOG).parquet(batch_path(log, batch_id))


def start_usage_ingest(
    spark: SparkSession,
    source_dir: str,
    work: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Run the ingestion stream over all available input (resuming from ``work``'s checkpoint)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        log_new_rows(batch, f"{work}/log", batch_id)

    stream = usage_stream(spark, source_dir, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(write), f"{work}/checkpoint")


def ingested_usage(spark: SparkSession, work: str) -> DataFrame:
    """The target table of an ingestion run: distinct on-time rows with their ``day``."""
    return read_batches(spark, f"{work}/log", LOG).where("on_time").select(*TARGET.fieldNames())


def diverted_usage(spark: SparkSession, work: str) -> DataFrame:
    """The side table of an ingestion run: late and invalid rows with their ``reason``."""
    return read_batches(spark, f"{work}/log", LOG).where("not on_time").select(*SIDE.fieldNames())


def streaming_usage_ingest(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest the usage log continuously; return the target table."""
    work = work_dir or job_dir(spark, "streaming_usage_ingest")
    start_usage_ingest(spark, source_dir, work, max_files_per_trigger)
    return ingested_usage(spark, work)
