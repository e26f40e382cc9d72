"""Physical plans stay on the JVM, avoid Cartesian products and push filters into scans."""

import os

import pytest

from playcf.operators.recommend import top_neighbours
from playcf.plans import daily, feeds, store, usage


def physical(df):
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


LAZY_JOBS = [
    daily.daily_recommend_metrics,
    daily.method_comparison,
    daily.holdout_evaluation,
    daily.users_without_recommendations,
    feeds.feed_similarity_all_measures,
    feeds.feed_recommend_unseen,
    feeds.recommend_from_stored_links,
    feeds.item_links_audit,
    usage.usage_log_quality,
    store.stored_precision_recall,
    store.user_recommendation_lists,
]


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_python_and_no_cartesian_product(spark, data_dir, job):
    plan = physical(job(spark, os.path.join(data_dir, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_window_bounds_reach_the_scan(spark, data_dir):
    config = daily.DailyConfig()
    usage = daily.load_usage(spark, os.path.join(data_dir, "sf0.001"), since=daily.first_day(config))
    plan = physical(daily.usage_window(usage, config.as_of, config.train_days))
    assert "GreaterThan(playtime_sum,60)" in plan
    assert "LessThan(playtime_sum,3600)" in plan
    assert "GreaterThanOrEqual(ymd,20181102)" in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    # co-occurrence ignores preference values, so the revision time is never read
    plan = physical(feeds.feed_sim_cooccurrence(spark, src))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("ReadSchema: struct<userid:string,itemid:string,pref:double>" in s for s in scans)
    plan = physical(feeds.feed_sim_cosine(spark, src))
    assert "ReadSchema: struct<userid:string,itemid:string,pref:double,updated_at:timestamp>" in plan


def test_top_k_is_cut_map_side(spark, data_dir):
    links = feeds.stored_links(spark, os.path.join(data_dir, "sf0.001"))
    df = top_neighbours(links, 8)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    logical = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in logical or "WindowGroupLimit" in final
