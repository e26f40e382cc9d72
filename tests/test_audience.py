"""Popular games as fillers, and the learned factors, against plain Python."""

import os

import numpy as np
import pytest

from playcf.operators.popularity import fill_with_popular, popularity_ranks
from playcf.plans import audience
from playcf.plans.daily import DailyConfig, plan_source
from playcf.sinks.writers import read_replaced


def test_lists_are_filled_around_the_users_own_games(spark):
    prefs = spark.createDataFrame([(u, i, 0.0) for i in range(12) for u in range(12 - i)], "userid long, itemid long, pref double")
    recs = spark.createDataFrame([(1, 0), (1, 3), (2, 99)], "userid long, itemid long")
    known = spark.createDataFrame([(1, 1), (1, 3), (3, 11), (4, 0), (4, 1), (4, 2)], "userid long, itemid long")
    filled = fill_with_popular(recs, known, popularity_ranks(prefs), 4)
    assert {(r.userid, r["rank"], r.itemid) for r in filled.collect()} == {
        (1, 3, 2), (1, 4, 4), (2, 2, 0), (2, 3, 1), (2, 4, 2), (3, 1, 0), (3, 2, 1), (3, 3, 2), (3, 4, 3),
        (4, 1, 3), (4, 2, 4), (4, 3, 5), (4, 4, 6),
    }


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_factors_beat_popularity(spark, data_dir, work_dir, scale):
    source = os.path.join(data_dir, scale)
    rows = audience.latent_factor_model(spark, source, work_dir=work_dir).collect()
    of = {kind: {r.id: np.array(r.factors) for r in rows if r.kind == kind} for kind in ("user", "item")}
    prefs = plan_source(spark, source, DailyConfig()).train.where("pref > 0").collect()
    users, items = ({name: k for k, name in enumerate(of[kind])} for kind in ("user", "item"))
    assert len(users) + len(items) == len(rows) and all(np.isfinite(r.factors).all() and len(r.factors) == 10 for r in rows)
    weight, liked = np.ones((len(users), len(items))), np.zeros((len(users), len(items)))
    for r in prefs:
        weight[users[r.userid], items[r.itemid]] += r.pref
        liked[users[r.userid], items[r.itemid]] = 1
    liking = np.array(list(of["user"].values())) @ np.array(list(of["item"].values())).T
    error = lambda guess: (weight * (liked - guess) ** 2).sum()
    assert error(liking) <= 0.9 * error(liked.mean(axis=0))

    found = {}
    for r in read_replaced(spark, f"{work_dir}/factor_recommendations").collect():
        found.setdefault(r.userid, []).append((r.itemid, r.liking))
    assert found
    for user, games in found.items():
        new = np.where(liked[users[user]] == 0, liking[users[user]], -np.inf)
        best = np.sort(new[np.isfinite(new)])[::-1][:8]
        assert np.allclose(sorted((g[1] for g in games), reverse=True), best, atol=1e-4)
        assert all(not liked[users[user], items[g[0]]] for g in games)
