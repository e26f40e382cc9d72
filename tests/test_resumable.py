"""Resumable multi-day jobs: a stopped run resumes and ends with the same rows."""

import datetime as dt
import os
import threading

import pytest
from pyspark.sql import functions as F

from playcf.operators.filters import filter_playtime
from playcf.operators.preferences import prefs_by_first_day, prefs_open_share
from playcf.plans import backfill
from playcf.plans.daily import DailyConfig, load_usage, plan_daily


def sorted_rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_backfill_resumes_without_doubling(spark, data_dir, work_dir):
    src = os.path.join(data_dir, "sf0.001")
    args = dict(first_day="2018-12-29", last_day="2019-01-01", work_dir=work_dir)
    partial = backfill.recommend_backfill(spark, src, stop_after=2, **args)
    assert sorted(r[0] for r in partial.select("as_of").distinct().collect()) == [dt.date(2018, 12, 29), dt.date(2018, 12, 30)]
    full = backfill.recommend_backfill(spark, src, **args)
    cols = ["as_of", "recommid", "userid", "itemid", "pref", "timestamp"]
    assert full.count() == full.select("as_of", "userid", "itemid").distinct().count()
    for day in ["2018-12-29", "2019-01-01"]:
        expect = plan_daily(load_usage(spark, src), DailyConfig(as_of=day)).recommendations
        got = full.where(F.col("as_of") == F.lit(day).cast("date")).drop("as_of")
        assert sorted_rows(got, cols[1:]) == sorted_rows(expect, cols[1:])
        assert got.select(F.min("timestamp")).first()[0] == int(
            dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc).timestamp()
        )


def test_backfill_runs_dates_at_the_same_time(spark, data_dir, work_dir, monkeypatch):
    together, plan = threading.Barrier(3, timeout=60), backfill.plan_from_prefs

    def waiting(*args):
        together.wait()
        return plan(*args)

    monkeypatch.setattr(backfill, "plan_from_prefs", waiting)
    args = dict(first_day="2018-12-30", last_day="2019-01-01", work_dir=work_dir)
    found = backfill.recommend_backfill(spark, os.path.join(data_dir, "sf0.001"), **args)
    assert found.select("as_of").distinct().count() == 3


def test_sliding_counts_equal_a_recount_after_every_step(spark, data_dir, work_dir):
    src = os.path.join(data_dir, "sf0.001")
    args = dict(first_as_of="2018-12-20", last_as_of="2019-01-01", work_dir=work_dir, compact_every=3)
    backfill.incremental_cooccurrence_counts(spark, src, stop_after=4, **args)
    final = backfill.incremental_cooccurrence_counts(spark, src, **args)
    presence = spark.read.parquet(f"{work_dir}/presence/{backfill.log_state(spark, src)}")
    cols = ["itemid1", "itemid2", "n_shared", "n_1", "n_2"]
    for as_of in [dt.date(2018, 12, 20), dt.date(2018, 12, 23), dt.date(2018, 12, 27), dt.date(2019, 1, 1)]:
        half, items = backfill._full_count(presence, as_of - dt.timedelta(days=60))
        recount = backfill.counts_view(half, items)
        stepped = backfill.counts_view(*backfill.counts_state(spark, work_dir, as_of))
        assert sorted_rows(stepped, cols) == sorted_rows(recount, cols)
    assert sorted_rows(final, cols) == sorted_rows(recount, cols)


def test_pairs_are_formed_once_however_many_days_pass(spark, data_dir, work_dir, monkeypatch):
    """After the first day, no step joins devices' games again: each only reads what drops out."""
    formed = []
    for name in ("pair_sums", "moved_pair_counts", "pair_counts_by_last_day"):
        count = getattr(backfill, name)
        monkeypatch.setattr(backfill, name, lambda *args, count=count, name=name: (formed.append(name), count(*args))[1])
    backfill.incremental_cooccurrence_counts(spark, os.path.join(data_dir, "sf0.001"), first_as_of="2018-12-27", work_dir=work_dir)
    assert sorted(formed) == ["pair_counts_by_last_day", "pair_sums"]


@pytest.fixture()
def growing_log(spark, data_dir, work_dir):
    """A folder whose usage log first lacks its last arrivals, and a function that adds them."""
    rows = spark.read.parquet(os.path.join(data_dir, "sf0.001", "play_log.parquet"))
    late = (F.col("ingest_ts") > "2018-12-27") | (F.xxhash64("packagename", "ymd") % 10 == 0)
    path = f"{work_dir}/source/play_log.parquet"
    rows.where(~late).write.parquet(path)
    return f"{work_dir}/source", lambda: rows.where(late).write.mode("append").parquet(path)


def test_sliding_counts_take_in_new_rows(spark, growing_log, work_dir):
    src, arrive = growing_log
    args = dict(first_as_of="2018-12-24", last_as_of="2019-01-01", compact_every=4)
    cols = ["itemid1", "itemid2", "n_shared", "n_1", "n_2"]
    before = sorted_rows(backfill.incremental_cooccurrence_counts(spark, src, work_dir=f"{work_dir}/a", stop_after=3, **args), cols)
    arrive()
    paused = backfill.incremental_cooccurrence_counts(spark, src, work_dir=f"{work_dir}/a", stop_after=0, **args)
    anew = backfill.incremental_cooccurrence_counts(spark, src, work_dir=f"{work_dir}/b", stop_after=3, **args)
    assert sorted_rows(paused, cols) == sorted_rows(anew, cols) != before
    final = backfill.incremental_cooccurrence_counts(spark, src, work_dir=f"{work_dir}/a", **args)
    recount = backfill.incremental_cooccurrence_counts(spark, src, work_dir=f"{work_dir}/c", first_as_of="2019-01-01")
    assert sorted_rows(final, cols) == sorted_rows(recount, cols)


def test_backfill_takes_in_new_rows(spark, growing_log, work_dir):
    src, arrive = growing_log
    args = dict(first_day="2018-12-31", last_day="2019-01-01", work_dir=f"{work_dir}/backfill")
    cols = ["recommid", "pref", "timestamp"]
    before = sorted_rows(backfill.recommend_backfill(spark, src, **args), cols)
    arrive()
    after = backfill.recommend_backfill(spark, src, **args)
    fresh = [plan_daily(load_usage(spark, src), DailyConfig(as_of=d)).recommendations for d in ("2018-12-31", "2019-01-01")]
    assert sorted_rows(after, cols) == sorted_rows(fresh[0].unionByName(fresh[1]), cols) != before


def test_all_windows_come_from_one_aggregation(spark, data_dir):
    """The plan scans the log once for 62 windows, and each equals the preferences of its own window."""
    src = os.path.join(data_dir, "sf0.001")
    usage = filter_playtime(load_usage(spark, src))
    firsts = [dt.date(2018, 12, 1) + dt.timedelta(days=k) for k in range(31)]
    found = prefs_by_first_day(usage, firsts)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1
    for first in firsts[::10]:
        cols = ["userid", "itemid", "pref"]
        assert sorted_rows(found.where(F.col("first_day") == F.lit(first)), cols) == sorted_rows(prefs_open_share(usage.where(F.col("day") >= F.lit(first))), cols)
