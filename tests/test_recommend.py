import re

import pytest

from playcf.operators.evaluation import precision_recall, user_hits
from playcf.operators.recommend import (
    exclude_seen,
    neighbour_lists,
    recommend_top_half,
    recommend_unseen,
    score_candidates,
    stamp_recommendations,
    top_fraction_per_user,
    top_neighbours,
    unseen_contenders,
)
from playcf.operators.similarity import sim_cooccurrence
from playcf.sources.schemas import PREFERENCES, SIMILARITIES

from tests.test_similarity import MATRIX

TS = 1706659200


@pytest.fixture()
def prefs(spark):
    return spark.createDataFrame(MATRIX, PREFERENCES)


def per_user(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["userid"], {})[r["itemid"]] = r["pref"]
    return out


def test_top_neighbours_break_ties_by_item(prefs):
    got = {}
    for r in top_neighbours(sim_cooccurrence(prefs), 2).collect():
        got.setdefault(r["itemid1"], []).append((r["rank"], r["itemid2"]))
    assert {k: [i for _, i in sorted(v)] for k, v in got.items()} == {
        "a": ["b", "d"], "b": ["a", "c"], "c": ["b", "d"], "d": ["a", "b"],
    }


def test_top_half_recommender_rounds_each_term(prefs):
    recs = recommend_top_half(sim_cooccurrence(prefs), prefs, 2, TS)
    assert per_user(recs) == {
        "u1": {"b": 4.0, "d": 2.4494},
        "u2": {"b": 2.6667, "d": 1.633},
        "u3": {"b": 3.4832, "d": 1.633},
        "u4": {"b": 3.3745},
        "u6": {"b": 1.3333},
    }
    row = recs.where("userid = 'u1' AND itemid = 'd'").first()
    assert (row["recommid"], row["timestamp"]) == ("u1_d", TS)


def test_unseen_recommender_never_returns_seen_items(prefs):
    recs = per_user(recommend_unseen(sim_cooccurrence(prefs), prefs, 2, TS))
    expected = {
        "u1": {"d": 3.674235},
        "u2": {"c": 2.666667, "d": 2.449490},
        "u3": {"a": 2.816497},
        "u4": {"b": 3.374575, "c": 2.707908},
        "u6": {"b": 1.333333, "d": 0.816497},
    }
    assert recs.keys() == expected.keys()
    for u, items in expected.items():
        assert recs[u] == pytest.approx(items, abs=1e-6)
    seen = {(u, i) for u, i, _ in MATRIX}
    assert not any((u, i) in seen for u, items in recs.items() for i in items)


def test_single_candidate_cases(spark):
    prefs = spark.createDataFrame([("u1", "a", 1.0), ("u1", "b", 1.0), ("u2", "a", 1.0)], PREFERENCES)
    sims = sim_cooccurrence(prefs)
    top = [(r["userid"], r["itemid"], r["pref"]) for r in recommend_top_half(sims, prefs, 8, TS).collect()]
    assert top == [("u1", "a", 0.7071)]
    unseen = [(r["userid"], r["itemid"], round(r["pref"], 6)) for r in recommend_unseen(sims, prefs, 8, TS).collect()]
    assert unseen == [("u2", "b", 0.707107)]


def test_per_term_rounding_differs_from_rounding_the_sum(spark):
    prefs = spark.createDataFrame([("u", "i1", 1.0), ("u", "i2", 1.0)], PREFERENCES)
    sims = spark.createDataFrame([("i1", "j", 2.04124), ("i2", "j", 0.408248)], SIMILARITIES)
    assert score_candidates(prefs, sims, 4).first()["pref"] == 2.4494
    assert score_candidates(prefs, sims).first()["pref"] == pytest.approx(2.449488)


def test_top_fraction_keeps_floor_half(spark):
    scores = spark.createDataFrame(
        [("u", f"i{k}", float(k)) for k in range(7)] + [("v", "x", 1.0)], "userid string, itemid string, pref double"
    )
    kept = top_fraction_per_user(scores, 0.5).collect()
    assert sorted(r["itemid"] for r in kept) == ["i4", "i5", "i6"]


def test_ids_collide_without_separator(spark):
    scores = spark.createDataFrame([("1", "23", 1.0), ("12", "3", 1.0)], "userid string, itemid string, pref double")
    assert stamp_recommendations(scores, TS).select("recommid").distinct().count() == 2
    assert stamp_recommendations(scores, TS, sep="").select("recommid").distinct().count() == 1


def test_neighbour_lists_follow_rank(prefs):
    lists = {r["itemid1"]: r for r in neighbour_lists(top_neighbours(sim_cooccurrence(prefs), 2)).collect()}
    assert lists["d"]["neighbours"] == ["a", "b"] and lists["d"]["n"] == 2


def test_metrics_of_the_top_half_recommender(prefs):
    recs = recommend_top_half(sim_cooccurrence(prefs), prefs, 2, TS)
    m = precision_recall(recs, prefs).first()
    assert (m["n_truth"], m["n_recs"], m["n_hits"], m["recall"], m["precision"]) == (11, 8, 4, 0.3636, 0.5)


def test_multiset_hits_and_empty_inputs(spark):
    truth = spark.createDataFrame([("u", "a", 1.0), ("u", "a", 1.0), ("u", "b", 1.0)], PREFERENCES)
    recs = spark.createDataFrame([("u", "a"), ("u", "a"), ("u", "a")], "userid string, itemid string")
    row = user_hits(recs, truth).first()
    assert (row["truth_items"], row["rec_items"], row["n_hits"]) == (["a", "a", "b"], ["a", "a", "a"], 2)
    none = precision_recall(recs.limit(0), truth).first()
    assert none.asDict() == {"n_truth": None, "n_recs": None, "n_hits": None, "recall": None, "precision": None}


def test_scored_terms_are_not_shuffled(spark, prefs):
    links = spark.createDataFrame([("A", "B", 0.5), ("B", "A", 0.5)], "itemid1 string, itemid2 string, similar double")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = exclude_seen(score_candidates(prefs, links), prefs)
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert dealt and not any("itemid2" in line or re.search(r"userid#\d+, \w+#", line) for line in dealt)


def test_unseen_candidates_keep_rows_without_a_user_or_item(spark):
    scores = spark.createDataFrame([(None, "a", 1.0), ("u", None, 2.0), ("u", "a", 3.0), ("v", "a", 4.0)], "userid string, itemid string, pref double")
    prefs = spark.createDataFrame([(None, "a", 0.0), ("u", None, 0.0), ("u", "a", 0.0), ("u", "a", 1.0)], "userid string, itemid string, pref double")
    assert sorted(r.pref for r in exclude_seen(scores, prefs).collect()) == [1.0, 2.0, 4.0]


def test_only_contenders_are_scored_and_the_best_stay(spark):
    """Made-up baskets: popular items, users with one to five of them, some without any opens."""
    rows = spark.range(3000).selectExpr(
        "concat('u', id % 900) as userid", "concat('i', int(200 * pow(pmod(hash(id), 1000) / 1000D, 2))) as itemid",
        "pow(pmod(hash(id, 1), 50) / 50D, 2) as pref",
    ).dropDuplicates(["userid", "itemid"]).localCheckpoint()
    sims = sim_cooccurrence(rows).localCheckpoint()
    recent = rows.where("pmod(hash(userid, itemid), 3) > 0")
    every, few = (recommend_unseen(sims, recent, 8, TS, positive=p).collect() for p in (False, True))
    assert {r.recommid: round(r.pref, 9) for r in few} == {r.recommid: round(r.pref, 9) for r in every}
    single = recent.where("pref > 0").dropDuplicates(["userid"])
    assert unseen_contenders(single, sims, 8).count() < score_candidates(single, sims).count() / 2
