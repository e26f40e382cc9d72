"""Side effects of the daily run: shares table, store upsert, idempotent rerun."""

import os

from playcf.operators.store import best_per_recommid
from playcf.plans import daily, sql, submit
from playcf.sinks.writers import KeyedStore, read_replaced

from tests.oracle import assert_same, connect


def test_rerun_leaves_the_same_store(spark, data_dir, work_dir):
    src = os.path.join(data_dir, "sf0.001")
    recs = sorted(r["recommid"] for r in daily.daily_recommend_job(spark, src, work_dir=work_dir).collect())
    store = KeyedStore(spark, f"{work_dir}/users_recomm")
    first = sorted(tuple(r) for r in store.read().collect())
    daily.daily_recommend_job(spark, src, work_dir=work_dir)
    second = sorted(tuple(r) for r in store.read().collect())
    assert first == second
    assert len(store.table.versions()) == 2
    assert recs == sorted(r[0] for r in first)
    shares = read_replaced(spark, f"{work_dir}/user_game_level")
    assert_same(shares, connect(src), sql.SHARES_REFRESH_SQL)


def test_pipeline_parameters_reach_the_run(spark, data_dir, work_dir):
    src = os.path.join(data_dir, "sf0.001")
    recs = daily.run_pipeline(spark, src, as_of="2018-12-31", method="cosine", k=4, work_dir=work_dir)
    expect = daily.plan_daily(
        daily.load_usage(spark, src), daily.DailyConfig(as_of="2018-12-31", method="cosine", k=4)
    ).recommendations
    assert sorted(tuple(r) for r in recs.collect()) == sorted(tuple(r) for r in expect.collect())


def test_jobs_without_neighbours_never_rank_them(spark, data_dir, work_dir, monkeypatch):
    def unexpected(*_):
        raise AssertionError("neighbours were computed")

    monkeypatch.setattr(daily, "top_neighbours", unexpected)
    src = os.path.join(data_dir, "sf0.001")
    assert daily.training_similarity(spark, src, work_dir=work_dir).count() > 0
    assert daily.daily_unseen_job(spark, src, work_dir=f"{work_dir}/unseen").count() > 0


def test_program_reads_a_catalogue_table(spark, data_dir, work_dir, capsys):
    src = os.path.join(data_dir, "sf0.001")
    daily.read_play_log(spark, src).createOrReplaceTempView("usage_of_games")
    program = ["--table", "usage_of_games", "--as-of", "2019-01-01", "--store", work_dir, "--shares-table", "shares_of_games"]
    submit.main(program)
    assert capsys.readouterr().out.count("precision") == 1
    submit.main(program)
    assert_same(spark.table("shares_of_games"), connect(src), sql.SHARES_REFRESH_SQL)
    stored = KeyedStore(spark, f"{work_dir}/users_recomm").read()
    expected = daily.daily_recommend_job(spark, src)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, expected.collect()))


def test_equal_record_ids_keep_the_higher_score(spark):
    rows = [("a_b_c", "a_b", "c", 0.5, 1), ("a_b_c", "a", "b_c", 0.5, 1), ("x_y", "x", "y", 0.1, 1), ("x_y", "x", "y", 0.2, 1)]
    recs = spark.createDataFrame(rows, "recommid string, userid string, itemid string, pref double, timestamp long")
    assert sorted(map(tuple, best_per_recommid(recs).collect())) == [rows[1], rows[3]]
