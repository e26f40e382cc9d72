"""How recommendations serve their users: uptake, comparison with popular games, full lists, a learned alternative."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playcf.functions.dates import epoch_midnight
from playcf.operators.evaluation import precision_recall
from playcf.operators.factors import best_unseen, fit_factors, number_ids
from playcf.operators.filters import filter_playtime
from playcf.operators.popularity import fill_with_popular, popularity_ranks, recommend_popular
from playcf.operators.ranking import describe_candidates, fit_chances, mark_played, ranking_quality, with_chances
from playcf.operators.recommend import recommendation_reasons, stamp_recommendations, top_fraction_per_user
from playcf.operators.succession import next_items
from playcf.plans.daily import DEFAULT_AS_OF, DailyConfig, load_usage, plan_holdout, plan_source, plan_usage_holdout
from playcf.session import job_dir, stage_table
from playcf.sinks.writers import replace_parquet
from playcf.sources.tables import read_table


def recommendation_uptake(spark: SparkSession, source_dir: str, days: int = 10) -> DataFrame:
    """Per run day, how many stored recommendations were played in the next ``days`` days, and for the first time."""
    run_day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("timestamp") / 86400).cast("int"))
    recs = read_table(spark, source_dir, "user_recs").groupBy("userid", "itemid", run_day.alias("run_day")).agg(F.count("*").alias("n"))
    plays = filter_playtime(load_usage(spark, source_dir)).where("day is not null").select("userid", "itemid", "day").distinct()
    after = F.col("day").between(F.date_add("run_day", 1), F.date_add("run_day", days))
    outcome = recs.join(plays, ["userid", "itemid"], "left").groupBy("userid", "itemid", "run_day", "n").agg(
        F.coalesce(F.bool_or(after), F.lit(False)).alias("played"),
        F.coalesce(F.bool_or(F.col("day") <= F.col("run_day")), F.lit(False)).alias("known"),
    )
    counted = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    return outcome.groupBy("run_day").agg(
        F.sum("n").alias("n_recs"),
        counted(F.col("played")).alias("n_played"),
        counted(F.col("played") & ~F.col("known")).alias("n_first"),
    ).withColumn("uptake", F.col("n_played") / F.col("n_recs"))


def next_games(spark: SparkSession, source_dir: str) -> DataFrame:
    """What users pick up next after each game, over the whole usage log."""
    plays = filter_playtime(load_usage(spark, source_dir))
    return next_items(plays.where("userid is not null and itemid is not null and day is not null"))


def because_you_played(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, k: int = 8) -> DataFrame:
    """The daily run's recommendations, each with the user's own game that speaks most for it."""
    plan = plan_source(spark, source_dir, DailyConfig(as_of=as_of, k=k))
    return recommendation_reasons(plan.recommendations, plan.recent, plan.neighbours)


def popularity_baseline_evaluation(spark: SparkSession, source_dir: str, split_day: str = "2018-12-22", k: int = 8) -> DataFrame:
    """Hold-out metrics of the recommender beside those of as many popular games for each user."""
    holdout = plan_holdout(spark, source_dir, split_day, k=k)
    recs = stage_table(holdout.recommendations, "recommendations")
    popular = recommend_popular(recs, popularity_ranks(holdout.train))
    rows = [
        precision_recall(found, holdout.truth).select(F.lit(name).alias("recommender"), "*")
        for name, found in (("similar", recs), ("popular", popular))
    ]
    return rows[0].unionByName(rows[1])


def filled_recommendation_lists(
    spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, k: int = 8, shortest: int = 8
) -> DataFrame:
    """The daily run's recommendations in order, each list filled up to ``shortest`` with popular new games."""
    plan = plan_source(spark, source_dir, DailyConfig(as_of=as_of, k=k))
    recs = stage_table(plan.recommendations.select("userid", "itemid", "pref"), "recommendations")
    ranks = stage_table(popularity_ranks(plan.train), "popularity")
    order = Window.partitionBy("userid").orderBy(F.col("pref").desc(), "itemid")
    similar = recs.select("userid", "itemid", F.row_number().over(order).alias("rank"), F.lit("similar").alias("source"), "pref")
    filled = fill_with_popular(recs, plan.recent, ranks, shortest).select(
        "userid", "itemid", F.col("rank").cast("int").alias("rank"), F.lit("popular").alias("source"), F.lit(None).cast("double").alias("pref")
    )
    return similar.unionByName(filled)


def latent_factor_model(
    spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, size: int = 10, n: int = 8, work_dir: str | None = None
) -> DataFrame:
    """Factors of all users and games of the training window.

    Writes them to ``factors``, and each recently active user's ``n`` games of
    highest liking among those new to it to ``factor_recommendations``.
    """
    work = work_dir or job_dir(spark, "latent_factor_model")
    plan = plan_source(spark, source_dir, DailyConfig(as_of=as_of))
    liked = plan.train.where("pref > 0")
    users, items = (stage_table(number_ids(liked, c, name), name) for c, name in (("userid", "user"), ("itemid", "item")))
    prefs = stage_table(liked.join(users, "userid").join(items, "itemid").select("user", "item", F.col("pref").cast("float").alias("pref")), "numbered")
    model = fit_factors(prefs, size)
    kinds = (("user", users, model.userFactors), ("item", items, model.itemFactors))
    found = [
        names.join(factors, names[kind] == factors["id"]).select(F.lit(kind).alias("kind"), F.col(f"{kind}id").alias("id"), F.col("features").alias("factors"))
        for kind, names, factors in kinds
    ]
    table = replace_parquet(found[0].unionByName(found[1]), f"{work}/factors")
    recent = users.join(plan.recent.select("userid").distinct(), "userid", "left_semi")
    best = best_unseen(model, recent, prefs, n).join(users, "user").join(items, "item").select("userid", "itemid", "liking")
    replace_parquet(best, f"{work}/factor_recommendations")
    return table


def learned_candidate_ranking(
    spark: SparkSession, source_dir: str, split_day: str = "2018-12-22", k: int = 8, outcome_days: int = 10, work_dir: str | None = None
) -> DataFrame:
    """The learned chance that each candidate of ``split_day`` is played from that day on.

    The model learns from the candidates of ``outcome_days`` earlier and what was played
    up to the split.  It is saved under ``models``.  Each user's better half by chance is
    written to ``recommendations``, and both quality figures, which need the
    usage after the split, are printed and written to ``quality``.
    """
    work = work_dir or job_dir(spark, "learned_candidate_ranking")
    split = dt.date.fromisoformat(split_day)
    earlier = split - dt.timedelta(days=outcome_days)
    usage = filter_playtime(load_usage(spark, source_dir, since=earlier - dt.timedelta(days=60)))
    daily = stage_table(usage.groupBy("userid", "itemid", "day").agg(F.sum("opens").alias("opens")), "daily_usage")

    past = plan_usage_holdout(daily.where(F.col("day") < F.lit(split)), earlier.isoformat(), k=k)
    examples = mark_played(describe_candidates(past.candidates, daily, earlier.isoformat()), past.truth)
    model = fit_chances(stage_table(examples, "examples"))
    if model is not None:
        model.save(f"{work}/models/{split_day}-{uuid.uuid4().hex}")

    now = plan_usage_holdout(daily, split_day, k=k)
    chances = replace_parquet(with_chances(model, describe_candidates(now.candidates, daily, split_day)), f"{work}/chances")
    best = top_fraction_per_user(chances.select("userid", "itemid", F.col("chance").alias("pref")))
    recs = replace_parquet(stamp_recommendations(best, epoch_midnight(split)), f"{work}/recommendations")
    quality = replace_parquet(ranking_quality(chances, recs, now.recommendations, now.truth), f"{work}/quality")
    print(f"candidate ranking {split_day}: {quality.first().asDict()}")
    return chances
