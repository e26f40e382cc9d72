"""The learned ranking of candidates, held against plain counts and later play."""

import datetime as dt
import os

import pytest
from pyspark.ml import PipelineModel

from playcf.operators.ranking import FEATURES, describe_candidates, fit_chances, mark_played, with_chances
from playcf.plans import audience
from playcf.plans.daily import plan_holdout
from playcf.sinks.snapshots import list_names
from playcf.sinks.writers import read_replaced


def test_candidates_are_described_by_earlier_days_only(spark):
    day = lambda d: dt.date(2020, 5, d)
    usage = spark.createDataFrame(
        [("u", "a", day(19), 2), ("u", "a", day(12), 1), ("u", "b", day(18), 4), ("v", "a", day(19), 1),
         ("u", "a", day(20), 9), ("w", "a", None, 3), (None, "a", day(19), 5)],
        "userid string, itemid string, day date, opens long",
    )
    candidates = spark.createDataFrame([("u", "a", 0.5), ("u", "c", 0.1), ("x", "a", 0.2)], "userid string, itemid string, pref double")
    rows = {(r.userid, r.itemid): [r[c] for c in FEATURES] for r in describe_candidates(candidates, usage, "2020-05-20").collect()}
    assert rows == {
        ("u", "a"): [0.5, 1, 2, 2, 3, 1, 2, 3, 3, 1, 2, 3, 3],
        ("u", "c"): [0.1, 0, 0, 0, 0, 61, 2, 3, 3, 1, 0, 0, 0],
        ("x", "a"): [0.2, 0, 0, 0, 0, 61, 0, 0, 0, 61, 2, 3, 3],
    }
    none = mark_played(describe_candidates(candidates, usage, "2020-05-20"), usage).where("false")
    assert fit_chances(none) is None
    assert {r.chance for r in with_chances(None, describe_candidates(candidates, usage, "2020-05-20")).collect()} == {0.0}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_learned_chances_beat_the_fixed_score(spark, data_dir, work_dir, scale):
    source = os.path.join(data_dir, scale)
    rows = audience.learned_candidate_ranking(spark, source, work_dir=work_dir).collect()
    holdout = plan_holdout(spark, source, "2018-12-22")
    candidates = {(r.userid, r.itemid) for r in holdout.candidates.collect()}
    truth = {(r.userid, r.itemid) for r in holdout.truth.collect()}
    chance = {(r.userid, r.itemid): r.chance for r in rows}
    assert chance.keys() == candidates and len(rows) == len(candidates) and all(0 <= c <= 1 for c in chance.values())

    share = len(truth & candidates) / len(candidates)
    error = sum((c - (pair in truth)) ** 2 for pair, c in chance.items()) / len(chance)
    assert error <= 0.75 * share * (1 - share)
    kept = set()
    for user in {u for u, _ in candidates}:
        own = sorted((-c, i) for (u, i), c in chance.items() if u == user)
        kept |= {(user, i) for _, i in own[: len(own) // 2]}
    fixed = {(r.userid, r.itemid) for r in holdout.recommendations.collect()}
    assert len(kept & truth) >= len(fixed & truth)

    assert {(r.userid, r.itemid) for r in read_replaced(spark, f"{work_dir}/recommendations").collect()} == kept
    quality = read_replaced(spark, f"{work_dir}/quality").first()
    assert (quality.n_candidates, quality.n_hits, quality.n_fixed_hits) == (len(candidates), len(kept & truth), len(fixed & truth))
    assert quality.error == pytest.approx(error) and quality.flat_error == pytest.approx(share * (1 - share))
    (saved,) = list_names(spark, f"{work_dir}/models")
    assert PipelineModel.load(f"{work_dir}/models/{saved}").stages[-1].getNumTrees == 20
