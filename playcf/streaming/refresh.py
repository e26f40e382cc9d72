"""Refreshing recommendations as usage arrives, instead of once a day.

A neighbour table is learned once per run from the usage log's training
window (as the daily job does).  The usage stream (on-time, distinct rows of
the ingestion stream, within the play-time bounds) is appended to a usage
table partitioned by day.  For every micro-batch, the devices it touches get
their recent preferences recomputed from that table (the 10 days before the
day after the newest day seen), are scored against the neighbours, and their
records in the store are replaced by the better half of their candidates.
Devices not in the batch keep their records.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playcf.functions.dates import epoch_midnight
from playcf.operators.filters import filter_lookback, filter_playtime
from playcf.operators.preferences import prefs_open_share
from playcf.operators.recommend import recommend_top_half
from playcf.operators.store import RECORD_COLUMNS
from playcf.plans.daily import DEFAULT_AS_OF, DailyConfig, load_usage, plan_daily
from playcf.session import job_dir
from playcf.sinks.partitioned import PartitionedTable
from playcf.sinks.snapshots import path_exists
from playcf.sources.schemas import RECOMMENDATIONS
from playcf.sources.tables import read_table
from playcf.streaming.common import batch_path, run_available
from playcf.streaming.daily_usage import usage_rows
from playcf.streaming.ingest import log_new_rows, usage_stream


def refresh_users(
    usage: DataFrame, users: DataFrame, neighbours: DataFrame, as_of, recent_days: int, k: int
) -> DataFrame:
    """Fresh records for ``users`` from their recent usage and the neighbour table."""
    recent_rows = filter_playtime(filter_lookback(usage, as_of, recent_days))
    recent_rows = recent_rows.join(users, "userid", "left_semi")
    prefs = prefs_open_share(recent_rows)
    return recommend_top_half(neighbours, prefs, k, epoch_midnight(as_of))


def streaming_recommendation_refresh(
    spark: SparkSession,
    source_dir: str,
    as_of: str = DEFAULT_AS_OF,
    k: int = 8,
    recent_days: int = 10,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the refresh stream over all available usage; return the store."""
    work = work_dir or job_dir(spark, "streaming_recommendation_refresh")
    neighbours_path = f"{work}/neighbours"
    if not path_exists(spark, f"{neighbours_path}/_SUCCESS"):
        plan = plan_daily(load_usage(spark, source_dir), DailyConfig(as_of=as_of, k=k))
        plan.neighbours.write.mode("overwrite").parquet(neighbours_path)
    neighbours = spark.read.parquet(neighbours_path)

    store = PartitionedTable(spark, f"{work}/users_recomm", RECOMMENDATIONS, "userid")
    if not store.versions():
        store.replace(read_table(spark, source_dir, "user_recs"))
    usage_path = f"{work}/usage"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        rows = usage_rows(log_new_rows(batch, f"{work}/log", batch_id))
        rows.write.mode("overwrite").partitionBy("day").parquet(batch_path(usage_path, batch_id))
        usage = spark.read.schema(rows.schema).parquet(usage_path)
        rows = spark.read.schema(rows.schema).parquet(batch_path(usage_path, batch_id))
        seen = store.note().get("newest")
        newest = max(filter(None, [rows.agg(F.max("day")).first()[0], seen and dt.date.fromisoformat(seen)]), default=None)
        if newest is None:
            return
        run_day = newest + dt.timedelta(days=1)
        users = rows.select("userid").distinct()
        fresh = refresh_users(usage, users, neighbours, run_day, recent_days, k)
        fresh = fresh.select(*RECORD_COLUMNS)
        store.update(store.parts_of(users), lambda stored: stored.join(users, "userid", "left_anti").unionByName(fresh), {"newest": newest.isoformat()})

    stream = usage_stream(spark, source_dir, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(refresh), f"{work}/checkpoint")
    return store.read()
