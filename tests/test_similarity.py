import math

import pytest
from pyspark.sql import functions as F

from playcf.operators.similarity import (
    cap_items_per_user,
    item_pair_stats,
    item_similarity,
    item_stats,
    pair_contribution_profile,
    pair_counts_by_item,
    pair_tasks,
    sim_cooccurrence,
    sim_cosine,
    sim_euclidean,
    sim_log_likelihood,
    similarity_all_measures,
)
from playcf.sources.schemas import PREFERENCES

# The 6-user, 5-item preference matrix; item e has a single user.
MATRIX = [
    ("u1", "a", 5.0), ("u1", "b", 3.0), ("u1", "c", 1.0),
    ("u2", "a", 4.0), ("u2", "b", 2.0),
    ("u3", "b", 1.0), ("u3", "c", 4.0), ("u3", "d", 2.0),
    ("u4", "a", 2.0), ("u4", "d", 5.0),
    ("u5", "e", 3.0),
    ("u6", "c", 2.0),
]

EXPECTED = {
    ("a", "b"): (0.666667, 0.916342, 0.522408, 0.404619),
    ("a", "c"): (0.333333, 0.162650, 0.200000, 0.404619),
    ("a", "d"): (0.408248, 0.276818, 0.250000, 0.000000),
    ("b", "c"): (0.666667, 0.408248, 0.434259, 0.404619),
    ("b", "d"): (0.408248, 0.099258, 0.500000, 0.000000),
    ("c", "d"): (0.408248, 0.324176, 0.333333, 0.000000),
}


@pytest.fixture()
def prefs(spark):
    return spark.createDataFrame(MATRIX, PREFERENCES)


def as_map(df):
    return {(r["itemid1"], r["itemid2"]): r["similar"] for r in df.collect()}


@pytest.mark.parametrize(
    "measure,pos",
    [(sim_cooccurrence, 0), (sim_cosine, 1), (sim_euclidean, 2), (sim_log_likelihood, 3)],
)
def test_measures_match_hand_values_in_both_directions(prefs, measure, pos):
    got = as_map(measure(prefs))
    assert len(got) == 12
    for (i, j), values in EXPECTED.items():
        assert got[(i, j)] == pytest.approx(values[pos], abs=1e-6)
        assert got[(j, i)] == got[(i, j)]
    assert all(i != j for i, j in got)
    assert not any("e" in pair for pair in got)


def test_all_measures_side_by_side_agree_with_single_measures(prefs):
    rows = {(r["itemid1"], r["itemid2"]): r for r in similarity_all_measures(prefs).collect()}
    assert len(rows) == 12
    for (i, j), values in EXPECTED.items():
        r = rows[(i, j)]
        got = (r["cooccurrence"], r["cosine"], r["euclidean"], r["log_likelihood"])
        assert got == pytest.approx(values, abs=1e-6)
    assert rows[("a", "b")]["n_shared"] == 2


def test_pair_and_item_stats(prefs):
    pairs = {(r["itemid1"], r["itemid2"]): r for r in item_pair_stats(prefs).collect()}
    assert set(pairs) == set(EXPECTED)
    ab = pairs[("a", "b")]
    assert (ab["n_shared"], ab["dot"], ab["sq_diff"]) == (2, 23.0, 8.0)
    stats = {r["itemid"]: r for r in item_stats(prefs).collect()}
    assert (stats["a"]["n_users"], stats["a"]["sum_sq"], stats["a"]["n_all"]) == (3, 45.0, 6)
    assert stats["e"]["n_users"] == 1


def test_heavy_users_split_into_blocks_give_the_same_pairs(prefs):
    plain = as_map(sim_cosine(prefs))
    blocked = as_map(sim_cosine(prefs, block_items=1))
    assert blocked.keys() == plain.keys()
    for k in plain:
        assert blocked[k] == pytest.approx(plain[k], abs=1e-12)


def test_results_survive_repartitioning(prefs):
    assert as_map(sim_euclidean(prefs.repartition(7, "itemid"))) == pytest.approx(as_map(sim_euclidean(prefs)))


def test_cooccurrence_equals_cosine_for_unit_preferences(prefs):
    ones = prefs.withColumn("pref", F.lit(1.0))
    a, b = as_map(sim_cooccurrence(ones)), as_map(sim_cosine(ones))
    assert a.keys() == b.keys()
    for k in a:
        assert a[k] == pytest.approx(b[k], abs=1e-12)


def test_counts_do_not_overflow(spark):
    n = 46341
    rows = spark.range(n).select(F.col("id").cast("string").alias("userid")).select(
        "userid", F.explode(F.array(F.lit("a"), F.lit("b"))).alias("itemid"), F.lit(1.0).alias("pref")
    )
    assert as_map(sim_cooccurrence(rows)) == {("a", "b"): 1.0, ("b", "a"): 1.0}


def test_zero_norm_drops_cosine_only(spark):
    prefs = spark.createDataFrame([("u1", "a", 0.0), ("u1", "b", 1.0)], PREFERENCES)
    assert sim_cosine(prefs).count() == 0
    assert as_map(sim_cooccurrence(prefs))[("a", "b")] == 1.0
    assert as_map(sim_euclidean(prefs))[("a", "b")] == 0.5


def test_euclidean_can_exceed_one(spark):
    prefs = spark.createDataFrame([("u1", "a", 1.0), ("u1", "b", 1.0), ("u2", "a", 1.0), ("u2", "b", 1.0)], PREFERENCES)
    assert as_map(sim_euclidean(prefs))[("a", "b")] == 2.0


def test_sample_value_one_over_root_five(spark):
    rows = [("u0", "a", 1.0)] + [(f"u{i}", "b", 1.0) for i in range(5)]
    got = as_map(sim_cooccurrence(spark.createDataFrame(rows, PREFERENCES)))
    assert got[("a", "b")] == pytest.approx(1 / math.sqrt(5))


def test_unknown_method_falls_back_with_a_warning(prefs, caplog):
    with caplog.at_level("WARNING"):
        got = as_map(item_similarity(prefs, "pearson"))
    assert got == as_map(sim_cooccurrence(prefs))
    assert "pearson" in caplog.text


def test_cap_keeps_best_items_and_profile_counts_pairs(spark, prefs):
    capped = cap_items_per_user(prefs, 2)
    u1 = sorted(r["itemid"] for r in capped.where("userid = 'u1'").collect())
    assert u1 == ["a", "b"]
    profile = {r["userid"]: r for r in pair_contribution_profile(prefs).collect()}
    assert profile["u1"]["n_pairs"] == 6 and profile["u5"]["n_pairs"] == 0
    assert sum(r["share"] for r in profile.values()) == pytest.approx(1.0)
    single = spark.createDataFrame([("u1", "a", 1.0)], PREFERENCES)
    assert pair_contribution_profile(single).first()["share"] is None


def test_empty_preferences_give_empty_tables(spark):
    empty = spark.createDataFrame([], PREFERENCES)
    assert sim_log_likelihood(empty).count() == 0
    assert similarity_all_measures(empty).count() == 0


@pytest.mark.parametrize("popular", [0, 2, 100])
def test_pairs_counted_item_by_item_are_the_same(spark, prefs, popular):
    rows = prefs.unionByName(spark.createDataFrame([(None, "a", 1.0), ("u1", None, 1.0)], PREFERENCES))
    assert as_map(sim_cooccurrence(rows, tasks=pair_tasks(rows))) == as_map(sim_cooccurrence(rows))
    found = {(r.itemid1, r.itemid2): (r.n_shared, r.n_1, r.n_2) for r in pair_counts_by_item(prefs, 3, popular).collect()}
    assert len(found) == 12 and found["a", "b"] == (2, 3, 3) and found["d", "c"] == (1, 2, 3)


def test_each_task_counts_a_bounded_number_of_pairs(spark):
    prefs = spark.range(40_000_000, 40_003_000).selectExpr("'u' as userid", "cast(id as string) as itemid", "1D as pref")
    assert pair_tasks(prefs) == 5
