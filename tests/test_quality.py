import datetime as dt

from playcf.operators.quality import (
    dedupe_usage_log,
    device_id_variants,
    item_links_audit,
    usage_log_quality,
)
from playcf.sources.schemas import PLAY_LOG, SIMILARITIES
from playcf.sources.usage_log import classify_usage_log

TS = dt.datetime(2018, 12, 2, 5, 0, tzinfo=dt.timezone.utc)
LATE = dt.datetime(2018, 12, 3, 0, 0, tzinfo=dt.timezone.utc)

# Made-up log rows covering each rule once or more.
ROWS = [
    ("0123456789abcdef", "com.a.game", 120, 2, "20181201", TS),
    ("0123456789abcdef", "com.a.game", 120, 2, "20181201", TS),
    ("0123456789ABCDEF ", "com.a.game", 60, 0, "20181201", LATE),
    (None, "com.a.game", 3600, 1, "2018-12-01", TS),
    ("fedcba9876543210", None, None, None, "20181131", TS),
    ("fedcba9876543210", "com.b.game", 100, -1, "20181201", TS),
]


def test_quality_rules(spark):
    df = spark.createDataFrame(ROWS, PLAY_LOG)
    got = {r["rule"]: r["n_rows"] for r in usage_log_quality(df).collect()}
    assert got == {
        "null_user": 1, "null_item": 1, "bad_day": 2, "null_playtime": 1, "null_opens": 1,
        "zero_opens": 1, "below_range": 1, "above_range": 1, "repeat": 1, "late": 1,
    }


def test_validation_labels_first_failure(spark):
    df = spark.createDataFrame(ROWS, PLAY_LOG)
    reasons = [r["reason"] for r in classify_usage_log(df).collect()]
    assert reasons == [None, None, None, "null_user", "null_item", "negative_value"]


def test_dedupe_and_spellings(spark):
    df = spark.createDataFrame(ROWS, PLAY_LOG)
    copies = max(r["n_copies"] for r in dedupe_usage_log(df).collect())
    assert copies == 2
    variants = device_id_variants(df).collect()
    assert [(r["device"], r["spellings"], r["n_rows"]) for r in variants] == [
        ("0123456789abcdef", ["0123456789ABCDEF ", "0123456789abcdef"], 3)
    ]


def test_links_audit(spark):
    links = spark.createDataFrame(
        [("a", "a", 0.5), ("a", "b", None), ("a", "b", 0.5), ("a", "b", 0.5), ("a", "b", 0.7),
         ("b", "a", 0.5), ("a", "c", 2.0)],
        SIMILARITIES,
    )
    got = {r["issue"]: r["n"] for r in item_links_audit(links).collect()}
    assert got == {"self_pair": 1, "null_similar": 1, "repeated_row": 1, "conflicting_pair": 1,
                   "one_way": 1, "above_one": 1}


def test_empty_log_reports_every_rule_with_zero(spark):
    got = usage_log_quality(spark.createDataFrame([], PLAY_LOG)).collect()
    assert sorted(r["rule"] for r in got) == sorted(
        ["null_user", "null_item", "bad_day", "null_playtime", "null_opens", "zero_opens",
         "below_range", "above_range", "repeat", "late"]
    )
    assert all(r["n_rows"] == 0 and r["share"] is None for r in got)


def test_approximate_reach_within_ten_percent(spark, data_dir):
    import os

    from pyspark.sql import functions as F

    from playcf.operators.quality import approx_item_reach
    from playcf.sources.tables import read_play_log

    raw = read_play_log(spark, os.path.join(data_dir, "sf0.01"))
    exact = {
        r["packagename"]: r["n"]
        for r in raw.where("packagename IS NOT NULL").groupBy("packagename")
        .agg(F.count_distinct("onlyid").alias("n")).collect()
    }
    approx = {r["itemid"]: r["n_devices"] for r in approx_item_reach(raw).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[g] - exact[g]) <= 0.1 * exact[g] for g in exact)


def test_approximate_reach_of_small_games(spark):
    from pyspark.sql import functions as F

    from playcf.operators.quality import approx_item_reach

    ids = spark.range(9 * 20_000).select(
        F.concat(F.lit("g"), (F.col("id") / 9).cast("long")).alias("packagename"),
        F.when(F.col("id") % 9 == 0, "").otherwise(F.col("id").cast("string")).alias("onlyid"),
    )
    assert [r["n_devices"] for r in approx_item_reach(ids).select("n_devices").distinct().collect()] == [9]


def test_load_keeps_valid_rows_and_quarantines_the_rest(spark, data_dir, work_dir):
    import os

    from playcf.plans.usage import load_usage_log, quarantined_usage
    from playcf.sources.tables import read_play_log

    src = os.path.join(data_dir, "odd")
    valid = load_usage_log(spark, src, work_dir=work_dir)
    bad = quarantined_usage(spark, work_dir)
    assert valid.count() + bad.count() == read_play_log(spark, src).count()
    reasons = {r["reason"] for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"null_user", "null_item", "bad_day", "null_playtime", "null_opens", "negative_value"}
    assert valid.where("userid IS NULL OR itemid IS NULL OR day IS NULL").count() == 0
