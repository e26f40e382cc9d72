"""Streaming jobs: results do not depend on micro-batch boundaries and survive restarts."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playcf.operators.filters import filter_playtime
from playcf.operators.preferences import user_item_totals
from playcf.plans import sql
from playcf.plans.daily import load_usage, usage_window
from playcf.streaming import daily_usage, ingest, recent_totals, store_merge

from tests.oracle import assert_same, connect


def split_table(src_dir, name, dst_dir, parts, order=None, upto=None):
    """Write table ``name`` as ``parts`` files (``order`` sorts rows first); keep the first ``upto``."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    if order:
        table = table.sort_by(order)
    os.makedirs(os.path.join(dst_dir, f"{name}.parquet"), exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts if upto is None else upto):
        pq.write_table(table.slice(i * step, step), os.path.join(dst_dir, f"{name}.parquet", f"part-{i:03d}.parquet"))


@pytest.fixture()
def small(data_dir):
    path = os.path.join(data_dir, "sf0.001")
    return path, connect(path)


def test_ingest_is_the_same_across_batches_and_restarts(spark, small, work_dir):
    path, con = small
    src = os.path.join(work_dir, "src")
    split_table(path, "play_log", src, 5, order="ingest_ts", upto=2)
    ingest.streaming_usage_ingest(spark, src, work_dir=f"{work_dir}/job", max_files_per_trigger=1)
    split_table(path, "play_log", src, 5, order="ingest_ts")
    got = ingest.streaming_usage_ingest(spark, src, work_dir=f"{work_dir}/job", max_files_per_trigger=1)
    assert_same(got, con, sql.INGESTED_USAGE_SQL)
    side = ingest.diverted_usage(spark, f"{work_dir}/job")
    total = con.sql("SELECT count(*) FROM (SELECT DISTINCT * FROM play_log)").fetchall()[0][0]
    assert got.count() + side.count() == total


def test_daily_totals_stream_across_a_restart(spark, small, work_dir):
    path, con = small
    src = os.path.join(work_dir, "src")
    args = dict(work_dir=f"{work_dir}/job", max_files_per_trigger=1, compact_every=2)
    split_table(path, "play_log", src, 5, order="ingest_ts", upto=3)
    daily_usage.streaming_daily_usage(spark, src, **args)
    split_table(path, "play_log", src, 5, order="ingest_ts")
    got = daily_usage.streaming_daily_usage(spark, src, **args)
    assert_same(got, con, sql.STREAMED_DAILY_TOTALS_SQL)


def test_store_stream_equals_batch_merge_in_any_order(spark, small, work_dir):
    path, con = small
    src = os.path.join(work_dir, "src")
    split_table(path, "rec_updates", src, 4, order=[("timestamp", "descending")])
    for f in ["user_recs.parquet"]:
        os.symlink(os.path.join(path, f), os.path.join(src, f))
    args = dict(work_dir=f"{work_dir}/job", max_files_per_trigger=1, compact_every=3)
    got = store_merge.streaming_store_upsert(spark, src, **args)
    assert_same(got, con, sql.STORE_UPSERT_SQL)
    again = store_merge.streaming_store_upsert(spark, src, **args)
    assert_same(again, con, sql.STORE_UPSERT_SQL)


def test_refresh_replaces_only_the_devices_that_played(spark, small, work_dir):
    from pyspark.sql import functions as F

    from playcf.sources.tables import read_table
    from playcf.streaming import refresh

    path, _ = small
    src = os.path.join(work_dir, "src")
    split_table(path, "play_log", src, 3, order="ingest_ts")
    for f in ["user_recs.parquet"]:
        os.symlink(os.path.join(path, f), os.path.join(src, f))
    store = refresh.streaming_recommendation_refresh(
        spark, src, work_dir=f"{work_dir}/job", max_files_per_trigger=1
    )
    stream_users = {
        r[0]
        for r in spark.read.parquet(f"{work_dir}/job/usage").select("userid").distinct().collect()
    }
    stored = read_table(spark, src, "user_recs")
    untouched = stored.where(~F.col("userid").isin(list(stream_users)))
    kept = store.join(untouched.select("recommid"), "recommid", "left_semi")
    assert kept.count() == untouched.count()
    assert store.groupBy("userid", "itemid").count().where("count > 1").count() == 0
    # a refreshed device's records all come from its last refresh, stamped with that run
    refreshed = store.where(F.col("userid").isin(list(stream_users)))
    stamps = refreshed.groupBy("userid").agg(F.count_distinct("timestamp").alias("n"))
    assert stamps.where("n > 1").count() == 0
    assert refreshed.where(F.col("timestamp") % 86400 != 0).count() == 0


def test_no_row_is_lost_when_files_arrive_newest_first(spark, small, work_dir):
    path, con = small
    src = os.path.join(work_dir, "src")
    split_table(path, "play_log", src, 4, order=[("ingest_ts", "descending")])
    got = ingest.streaming_usage_ingest(spark, src, work_dir=f"{work_dir}/job", max_files_per_trigger=1)
    assert_same(got, con, sql.INGESTED_USAGE_SQL)
    total = con.sql("SELECT count(*) FROM (SELECT DISTINCT * FROM play_log)").fetchall()[0][0]
    assert got.count() + ingest.diverted_usage(spark, f"{work_dir}/job").count() == total


def test_recent_totals_are_summed_without_python(spark):
    stream = spark.readStream.format("rate").load().selectExpr("'u' as userid", "'g' as itemid", "100D as playtime", "value as opens", "date(timestamp) as day")
    plan = recent_totals.day_sums_stream(stream)._jdf.queryExecution().analyzed().toString()
    assert "Aggregate" in plan and "Python" not in plan and "Pandas" not in plan


def test_recent_totals_equal_the_batch_across_a_restart(spark, small, work_dir):
    path, _ = small
    src = os.path.join(work_dir, "src")
    args = dict(work_dir=f"{work_dir}/job", max_files_per_trigger=1)
    usage = load_usage(spark, path)

    def expected(rows):
        newest = filter_playtime(rows).where("userid is not null").agg(F.max("day")).first()[0]
        totals = user_item_totals(usage_window(rows, str(newest + dt.timedelta(days=1)), 10).where("userid is not null"))
        return sorted(map(tuple, totals.collect()), key=str)

    split_table(path, "play_log", src, 3, order="ingest_ts", upto=2)
    first = recent_totals.streaming_recent_totals(spark, src, **args)
    assert sorted(map(tuple, first.collect()), key=str) == expected(load_usage(spark, src))
    split_table(path, "play_log", src, 3, order="ingest_ts")
    got = recent_totals.streaming_recent_totals(spark, src, **args)
    assert sorted(map(tuple, got.collect()), key=str) == expected(usage)
