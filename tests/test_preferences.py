import datetime as dt

import pytest
from pyspark.sql import functions as F

from playcf.operators.filters import filter_lookback, filter_playtime
from playcf.operators.preferences import (
    prefs_open_share,
    prefs_time_open_share,
    usage_shares,
    user_item_totals,
    user_totals,
)
from playcf.plans.daily import usage_window
from playcf.sources.schemas import PLAY_LOG, USAGE
from playcf.sources.usage_log import read_usage_log

D = dt.date

# Usage rows around the window and play-time boundaries (as_of 2024-03-01).
LOG = [
    ("u1", "a", 600, 3, D(2024, 2, 25)),
    ("u1", "a", 300, 1, D(2024, 2, 20)),
    ("u1", "b", 100, 4, D(2024, 1, 1)),
    ("u1", "c", 60, 9, D(2024, 2, 25)),
    ("u1", "c", 3600, 9, D(2024, 2, 25)),
    ("u1", "d", 500, 5, D(2023, 12, 31)),
    ("u2", "a", 61, 1, D(2024, 2, 28)),
    ("u2", "b", 3599, 31, D(2024, 2, 28)),
    ("u2", "c", None, 5, D(2024, 2, 28)),
    ("u3", "a", 100, 0, D(2024, 2, 28)),
    (None, "a", 100, 1, D(2024, 2, 28)),
]


@pytest.fixture()
def log(spark):
    return spark.createDataFrame(LOG, USAGE)


def by_key(df, *cols):
    return {(r["userid"], r["itemid"]): tuple(r[c] for c in cols) for r in df.collect()}


def test_sixty_day_shares_and_both_formulas(log):
    rows = usage_window(log, "2024-03-01", 60)
    shares = by_key(usage_shares(rows), "playtime_share", "open_share")
    assert shares == {
        ("u1", "a"): (0.9, 0.5),
        ("u1", "b"): (0.1, 0.5),
        ("u2", "a"): (0.0167, 0.0312),
        ("u2", "b"): (0.9833, 0.9688),
        ("u3", "a"): (1.0, None),
    }
    open_pref = by_key(prefs_open_share(rows), "pref")
    assert set(open_pref) == {("u1", "a"), ("u1", "b"), ("u2", "a"), ("u2", "b")}
    assert open_pref[("u2", "a")][0] == pytest.approx(0.00097344, abs=1e-15)
    assert open_pref[("u2", "b")][0] == pytest.approx(0.93857344, abs=1e-15)
    time_pref = by_key(prefs_time_open_share(rows), "pref")
    assert time_pref == {
        ("u1", "a"): (0.45,),
        ("u1", "b"): (0.05,),
        ("u2", "a"): (0.0005,),
        ("u2", "b"): (0.9526,),
    }


def test_ten_day_window_keeps_the_cutoff_day(log):
    shares = by_key(usage_shares(usage_window(log, "2024-03-01", 10)), "playtime_share", "open_share")
    assert shares[("u1", "a")] == (1.0, 1.0)
    assert ("u1", "b") not in shares


def test_filters_keep_repeats_and_drop_bounds(log):
    kept = filter_playtime(log).collect()
    assert sorted(r["playtime"] for r in kept) == [61, 100, 100, 100, 300, 500, 600, 3599]
    since = filter_lookback(log, "2024-03-01", 60).collect()
    assert min(r["day"] for r in since) == D(2024, 1, 1)


def test_totals_count_null_items_and_group_null_users(spark):
    rows = spark.createDataFrame(
        [("u1", "a", 100, 1, D(2024, 1, 5)), ("u1", None, 100, None, D(2024, 1, 5)), (None, "a", 70, 2, D(2024, 1, 5))],
        USAGE,
    )
    totals = {r["userid"]: (r["playtime_total"], r["opens_total"]) for r in user_totals(rows).collect()}
    assert totals == {"u1": (200, 1), None: (70, 2)}
    items = {(r["userid"], r["itemid"]): r["opens"] for r in user_item_totals(rows).collect()}
    assert items[("u1", None)] is None
    shares = usage_shares(rows).collect()
    assert [(r["userid"], r["itemid"], r["playtime_share"]) for r in shares] == [("u1", "a", 0.5)]


def test_compact_days_are_parsed_strictly(spark):
    raw = spark.createDataFrame(
        [
            ("u", "g", 100, 1, text, dt.datetime(2018, 12, 2))
            for text in ["20181201", "2018-12-01", "20181131", "2018113", "", None, "00000000", "20160229"]
        ],
        PLAY_LOG,
    )
    days = [r["day"] for r in read_usage_log(raw).collect()]
    assert days == [D(2018, 12, 1), None, None, None, None, None, None, D(2016, 2, 29)]


def test_since_bound_on_raw_text_reaches_the_scan(spark, work_dir):
    # a yyyy-MM-dd value compares below any yyyyMMdd cutoff and is not a day anyway
    spark.createDataFrame(
        [("u", "g", 100, 1, t, dt.datetime(2024, 1, 1)) for t in ["20240105", "20231231", "2024-01-05", "20240230"]],
        PLAY_LOG,
    ).write.parquet(f"{work_dir}/log")
    got = read_usage_log(spark.read.schema(PLAY_LOG).parquet(f"{work_dir}/log"), since=D(2024, 1, 1))
    assert [r["day"] for r in got.collect()] == [D(2024, 1, 5)]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(ymd,20240101)" in plan


def test_compact_day_older_than_window_is_dropped(spark):
    raw = spark.createDataFrame([("u1", "a", 100, 1, "20240105", dt.datetime(2024, 1, 6))], PLAY_LOG)
    assert usage_window(read_usage_log(raw), "2024-03-01", 10).count() == 0


def test_zero_opens_give_null_share_and_no_preference(spark):
    rows = spark.createDataFrame([("u3", "a", 100, 0, D(2024, 2, 28))], USAGE)
    assert usage_shares(rows).select(F.col("open_share")).first()[0] is None
    assert prefs_open_share(rows).count() == 0
