"""Streaming daily totals of play time and opens per device and game.

The stream is the ingestion stream's on-time, de-duplicated rows with known
device and game.  Each micro-batch is reduced to partial totals per
(day, userid, itemid) and appended under its batch id, then folded into the
totals table, which is partitioned by device and notes how many batches it
holds; only partitions of devices with new rows are rewritten.
Sums are associative, so the result is the same whatever the micro-batch
boundaries, and appends keyed by batch id make replays after a restart
harmless.  Late rows are never admitted, so no total changes after its day's
lateness limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playcf.session import job_dir
from playcf.sinks.partitioned import PartitionedTable
from playcf.sinks.snapshots import path_exists
from playcf.streaming.common import batch_path, run_available, write_batch
from playcf.streaming.ingest import log_new_rows, usage_stream

TOTALS = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("userid", T.StringType()),
        T.StructField("itemid", T.StringType()),
        T.StructField("playtime", T.LongType()),
        T.StructField("opens", T.LongType()),
        T.StructField("n_rows", T.LongType()),
    ]
)
KEY = ["day", "userid", "itemid"]


def _partial_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEY).agg(
        F.sum("playtime").alias("playtime"), F.sum("opens").alias("opens"), F.count("*").alias("n_rows")
    )


def usage_rows(batch: DataFrame) -> DataFrame:
    """On-time rows with known ids, as working columns."""
    return batch.where(
        F.col("reason").isNull() & F.col("onlyid").isNotNull() & F.col("packagename").isNotNull()
    ).select(
        "day",
        F.col("onlyid").alias("userid"),
        F.col("packagename").alias("itemid"),
        F.col("playtime_sum").alias("playtime"),
        F.col("open_number").alias("opens"),
    )


def combine_totals(parts: DataFrame) -> DataFrame:
    """Totals from partial totals: NULL sums stay NULL only when every part is NULL."""
    return parts.groupBy(*KEY).agg(
        F.sum("playtime").alias("playtime"), F.sum("opens").alias("opens"), F.sum("n_rows").alias("n_rows")
    )


def fold_partials(table: PartitionedTable, partials_root: str, upto: int) -> None:
    """Fold the partial totals of batches up to ``upto`` into the totals table.

    The table notes how many batches it holds, in the same step that publishes
    their rows, so a replayed batch is never counted twice.
    """
    spark = table.spark
    done = table.note().get("batches", 0)
    if done > upto:
        return
    paths = [batch_path(partials_root, b) for b in range(done, upto + 1)]
    paths = [p for p in paths if path_exists(spark, f"{p}/_SUCCESS")]
    if paths:
        new = spark.read.schema(TOTALS).parquet(*paths)
        table.update(table.parts_of(new), lambda stored: combine_totals(stored.unionByName(new)), {"batches": upto + 1})


def streaming_daily_usage(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int = 1,
) -> DataFrame:
    """Run the daily-totals stream over all available input and return the totals table.

    Every micro-batch appends its partial totals; every ``compact_every``
    batches (and at the end of the run) they are folded into the totals table.
    """
    work = work_dir or job_dir(spark, "streaming_daily_usage")
    table = PartitionedTable(spark, f"{work}/totals", TOTALS, "userid")
    partials = f"{work}/partials"
    last = {"batch": None}

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(_partial_totals(usage_rows(log_new_rows(batch, f"{work}/log", batch_id))), partials, batch_id)
        last["batch"] = batch_id
        if (batch_id + 1) % compact_every == 0:
            fold_partials(table, partials, batch_id)

    stream = usage_stream(spark, source_dir, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(write), f"{work}/checkpoint")
    if last["batch"] is not None:
        fold_partials(table, partials, last["batch"])
    return table.read()
