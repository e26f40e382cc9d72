"""Learning which candidates users go on to play, from how earlier candidates fared.

A candidate is described by its similarity score, by the user's own history
with the game, and by how active the user and how popular the game are.  Gradient-boosted
trees learn the chance of play from candidates whose next days are known.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Spans before the split day, in days, over which play is counted.
SPANS = (3, 10, 60)
OWN = [f"own_{n}" for n in SPANS] + ["own_opens", "own_gap"]
USER = [f"user_{n}" for n in SPANS] + ["user_gap"]
GAME = [f"game_{n}" for n in SPANS]
FEATURES = ["score", *OWN, *USER, *GAME]


def describe_candidates(candidates: DataFrame, usage: DataFrame, split_day: str) -> DataFrame:
    """``userid, itemid`` and the ``FEATURES`` of each scored candidate, from ``usage`` before ``split_day`` only.

    ``own_n``, ``user_n`` and ``game_n`` count the days of play within n days before
    the split: of the user with the game, of the user with any game (a day counts
    once for each), and of all users with the game.  Gaps are days since the last
    play, one more than the longest span if there was none.
    """
    split = F.lit(dt.date.fromisoformat(split_day))
    age = F.datediff(split, "day")
    never = max(SPANS) + 1
    known = usage.where((age > 0) & (age < never) & F.col("userid").isNotNull() & F.col("itemid").isNotNull())
    days = known.groupBy("userid", "itemid", age.alias("age")).agg(F.sum("opens").alias("opens"))
    own = days.groupBy("userid", "itemid").agg(
        *(F.count(F.when(F.col("age") <= n, 1)).alias(f"own_{n}") for n in SPANS),
        F.sum("opens").alias("own_opens"),
        F.min("age").alias("own_gap"),
    )
    user = own.groupBy("userid").agg(*(F.sum(f"own_{n}").alias(f"user_{n}") for n in SPANS), F.min("own_gap").alias("user_gap"))
    game = own.groupBy("itemid").agg(*(F.sum(f"own_{n}").alias(f"game_{n}") for n in SPANS))
    described = (
        candidates.select("userid", "itemid", F.col("pref").alias("score"))
        .join(own, ["userid", "itemid"], "left").join(user, "userid", "left").join(game, "itemid", "left")
    )
    absent = {c: never if c.endswith("gap") else 0 for c in FEATURES}
    return described.select("userid", "itemid", *(F.coalesce(c, F.lit(absent[c])).cast("double").alias(c) for c in FEATURES))


def ranking_quality(chances: DataFrame, kept: DataFrame, fixed: DataFrame, truth: DataFrame) -> DataFrame:
    """One row on how well ``chances`` foretell ``truth``, and whether they choose better than fixed scores.

    ``error`` is the mean squared difference between chance and outcome, ``flat_error``
    that of giving every candidate the same chance, the share that was played.
    ``n_hits`` and ``n_fixed_hits`` count the played games among ``kept`` and ``fixed``.
    """
    played = F.col("played")
    errors = mark_played(chances, truth).agg(
        F.count("*").alias("n_candidates"),
        F.avg(F.pow(F.col("chance") - played, F.lit(2))).alias("error"),
        (F.avg(played) * (1 - F.avg(played))).alias("flat_error"),
    )
    hits = [mark_played(recs.select("userid", "itemid"), truth).agg(F.coalesce(F.sum("played"), F.lit(0)).cast("long")) for recs in (kept, fixed)]
    return errors.select("*", hits[0].scalar().alias("n_hits"), hits[1].scalar().alias("n_fixed_hits"))


def mark_played(candidates: DataFrame, truth: DataFrame) -> DataFrame:
    """Candidates with ``played``: 1 if ``truth`` has the pair, else 0."""
    pairs = truth.select("userid", "itemid", F.lit(1.0).alias("_played")).distinct()
    return candidates.join(pairs, ["userid", "itemid"], "left").withColumn("played", F.coalesce("_played", F.lit(0.0))).drop("_played")


def fit_chances(examples: DataFrame, trees: int = 20, depth: int = 3) -> PipelineModel | None:
    """The model of ``played`` by the ``FEATURES``; None without examples."""
    if examples.isEmpty():
        return None
    learner = GBTClassifier(
        featuresCol="features", labelCol="played",
        maxIter=trees, maxDepth=depth, stepSize=0.2, subsamplingRate=0.8, seed=1,
    )
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), learner]).fit(examples)


def with_chances(model: PipelineModel | None, described: DataFrame) -> DataFrame:
    """``userid, itemid, chance``: the learned probability that the user plays the game, 0 without a model."""
    if model is None:
        return described.select("userid", "itemid", F.lit(0.0).alias("chance"))
    return model.transform(described).select("userid", "itemid", vector_to_array("probability")[1].alias("chance"))
