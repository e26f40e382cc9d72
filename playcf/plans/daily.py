"""The daily recommendation run and its variants.

The run learns item similarity from a long window of usage (60 days before
``as_of``), scores each recently active device (10-day window) against the
neighbours of its games, keeps the better half of its candidates, writes them
to the recommendation store, and reports in-sample precision and recall.

Windows have no upper bound: rows dated on or after ``as_of`` also count.
Every function here builds one lazy plan; only the sinks and the caller run it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playcf.functions.dates import epoch_midnight
from playcf.functions.rounding import round_half_even
from playcf.operators.evaluation import precision_recall
from playcf.operators.filters import filter_lookback, filter_playtime
from playcf.operators.preferences import (
    open_share_pref,
    window_prefs,
    window_shares,
    windowed_open_share_prefs,
    time_open_share_pref,
    usage_shares,
)
from playcf.operators.recommend import (
    recommend_from_neighbours,
    recommend_unseen,
    score_candidates,
    top_neighbours,
)
from playcf.operators.similarity import item_similarity, similarity_all_measures
from playcf.operators.store import best_per_recommid
from playcf.session import job_dir, stage_table
from playcf.sinks.writers import KeyedStore, name_in_catalogue, replace_parquet, save_bucketed, save_usage_shares
from playcf.sources.tables import read_play_log
from playcf.sources.usage_log import read_usage_log

# Run date of the bundled usage period (it ends on 2018-12-31).
DEFAULT_AS_OF = "2019-01-01"
# Fixed first day of the older loader.
LEGACY_START = "2018-11-10"


@dataclass(frozen=True)
class DailyConfig:
    """Parameters of one daily run."""

    as_of: str = DEFAULT_AS_OF
    train_days: int = 60
    recent_days: int = 10
    k: int = 8
    method: str = "cooccurrence"
    run_ts: int | None = None
    # Half-even places applied to similarity before ranking and scoring; None keeps it exact.
    sim_places: int | None = None

    @property
    def stamp(self) -> int:
        return self.run_ts if self.run_ts is not None else epoch_midnight(self.as_of)


def usage_window(usage: DataFrame, as_of, days: int) -> DataFrame:
    """Working rows of the ``days``-day window before ``as_of`` within the play-time bounds.

    The cheap play-time test is applied first, so Spark evaluates it before
    the day comparison.
    """
    return filter_lookback(filter_playtime(usage), as_of, days)


def round_similarity(sims: DataFrame, places: int | None) -> DataFrame:
    if places is None:
        return sims
    return sims.withColumn("similar", round_half_even("similar", places))


@dataclass
class DailyPlan:
    """DataFrames of one daily run.

    The neighbour table (at most ``k`` rows per game) is written when it is first
    asked for, so a job that only needs the similarity computes its pairs once.
    """

    config: DailyConfig
    train: DataFrame
    recent: DataFrame
    similarity: DataFrame
    #: The recent window's usage shares, if they were asked for.
    recent_shares: DataFrame | None = None

    @cached_property
    def neighbours(self) -> DataFrame:
        return stage_table(top_neighbours(self.similarity, self.config.k), "neighbours")

    @cached_property
    def recommendations(self) -> DataFrame:
        return recommend_from_neighbours(self.neighbours, self.recent, self.config.stamp)


def plan_from_prefs(train: DataFrame, recent: DataFrame, config: DailyConfig) -> DailyPlan:
    """The daily run from both windows' preferences."""
    return DailyPlan(config, train, recent, round_similarity(item_similarity(train, config.method), config.sim_places))


def plan_daily(usage: DataFrame, config: DailyConfig = DailyConfig(), with_shares: bool = False) -> DailyPlan:
    """Build the daily run over a working usage log (``read_usage_log`` columns).

    Both windows come out of one aggregation of the log (see
    ``windowed_open_share_prefs``), written once and read by both the
    similarity and the scoring, so the log is scanned once.  ``with_shares`` takes
    the recent window's usage shares from it too.
    """
    return plan_bounded(filter_playtime(usage), config, with_shares)


def plan_bounded(usage: DataFrame, config: DailyConfig, with_shares: bool = False) -> DailyPlan:
    """The daily run over usage that is already limited to the play-time bounds; it may be summed by day."""
    as_of = dt.date.fromisoformat(config.as_of)
    firsts = {
        "train": as_of - dt.timedelta(days=config.train_days),
        "recent": as_of - dt.timedelta(days=config.recent_days),
    }
    rows = filter_lookback(usage, config.as_of, max(config.train_days, config.recent_days))
    # Both windows' preferences are written once: the similarity reads one
    # window and scoring the other, and neither should rescan the log.
    windowed = windowed_open_share_prefs(rows, firsts, shares_of="recent" if with_shares else None)
    windowed = stage_table(windowed, "preferences")
    plan = plan_from_prefs(window_prefs(windowed, "train"), window_prefs(windowed, "recent"), config)
    if with_shares:
        plan.recent_shares = open_share_pref(window_shares(windowed))
    return plan


def load_usage(spark: SparkSession, source_dir: str, since=None) -> DataFrame:
    """The usage log of a source folder, read with its declared schema and projected.

    ``since`` drops days before it at the scan (see ``read_usage_log``).
    """
    return read_usage_log(read_play_log(spark, source_dir), since=since)


def first_day(config: DailyConfig) -> dt.date:
    """The earliest day either window of a run reads."""
    span = max(config.train_days, config.recent_days)
    return dt.date.fromisoformat(config.as_of) - dt.timedelta(days=span)


def plan_source(spark: SparkSession, source_dir: str, config: DailyConfig) -> DailyPlan:
    """The daily run over the usage log of a source folder."""
    return plan_daily(load_usage(spark, source_dir, since=first_day(config)), config)


def reported_metrics(config: DailyConfig, recs: DataFrame, truth: DataFrame) -> DataFrame:
    """Precision and recall of a run, computed once and printed."""
    metrics = stage_table(precision_recall(recs, truth), "metrics")
    print(f"daily run {config.as_of} {config.method}: {metrics.first().asDict()}")
    return metrics


def run_daily(
    usage: DataFrame,
    config: DailyConfig,
    work: str,
    report: bool = True,
    keep_days: int | None = None,
    shares_name: str | None = None,
    shares_buckets: int | None = None,
) -> DataFrame:
    """Run the daily job over a working usage log, with its side effects in ``work``.

    1. replace the usage shares table with the recent window's shares, also under
       catalogue name ``shares_name`` if given, there in ``shares_buckets`` by user if given;
    2. write the run's recommendations to ``runs/as_of=<day>`` (replacing a
       previous run of the same day, so a rerun is idempotent);
    3. upsert them into the recommendation store by ``recommid``, without records
       older than ``keep_days`` days if given;
    4. print precision and recall against the recent preferences.

    Any failing write raises and fails the run.  Returns the recommendations.
    """
    plan = plan_daily(usage, config, with_shares=True)
    saved = save_usage_shares(plan.recent_shares, f"{work}/user_game_level")
    if shares_name and shares_buckets:
        save_bucketed(saved, f"{work}/bucketed_shares", shares_name, "userid", shares_buckets)
    elif shares_name:
        name_in_catalogue(saved, f"{work}/user_game_level", shares_name)
    recs = replace_parquet(plan.recommendations, f"{work}/runs/as_of={config.as_of}")
    KeyedStore(recs.sparkSession, f"{work}/users_recomm").write(best_per_recommid(recs), config.as_of, keep_days)
    if report:
        reported_metrics(config, recs, plan.recent)
    return recs


def run_daily_job(
    spark: SparkSession,
    source_dir: str,
    config: DailyConfig = DailyConfig(),
    work_dir: str | None = None,
    report: bool = True,
) -> DataFrame:
    """``run_daily`` over the usage log of a source folder."""
    usage = load_usage(spark, source_dir, since=first_day(config))
    return run_daily(usage, config, work_dir or job_dir(spark, "daily_recommend_job"), report)


def run_pipeline(
    spark: SparkSession,
    source_dir: str,
    as_of: str = DEFAULT_AS_OF,
    train_days: int = 60,
    recent_days: int = 10,
    method: str = "cooccurrence",
    k: int = 8,
    work_dir: str | None = None,
) -> DataFrame:
    """The whole daily run with every parameter exposed (see ``run_daily_job``)."""
    config = DailyConfig(as_of=as_of, train_days=train_days, recent_days=recent_days, k=k, method=method)
    return run_daily_job(spark, source_dir, config, work_dir)


def daily_recommend_job(
    spark: SparkSession,
    source_dir: str,
    as_of: str = DEFAULT_AS_OF,
    k: int = 8,
    method: str = "cooccurrence",
    work_dir: str | None = None,
) -> DataFrame:
    """Daily run: co-occurrence over 60 days, better half of 8-neighbour candidates."""
    config = DailyConfig(as_of=as_of, k=k, method=method)
    return run_daily_job(spark, source_dir, config, work_dir)


def daily_llr_recommend_job(
    spark: SparkSession,
    source_dir: str,
    as_of: str = DEFAULT_AS_OF,
    k: int = 8,
    method: str = "logLikelihoodSimilar",
    work_dir: str | None = None,
) -> DataFrame:
    """Daily run with log-likelihood similarity, rounded to 6 places before ranking."""
    config = DailyConfig(as_of=as_of, k=k, method=method, sim_places=6)
    return run_daily_job(spark, source_dir, config, work_dir)


def daily_recommend_metrics(
    spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, k: int = 8
) -> DataFrame:
    """In-sample precision and recall of the daily run against its recent preferences, also printed."""
    plan = plan_source(spark, source_dir, DailyConfig(as_of=as_of, k=k))
    return reported_metrics(plan.config, plan.recommendations, plan.recent)


def daily_unseen_job(
    spark: SparkSession,
    source_dir: str,
    as_of: str = DEFAULT_AS_OF,
    n: int = 8,
    work_dir: str | None = None,
) -> DataFrame:
    """The other recommender: the ``n`` best unseen games per recent device, unrounded."""
    config = DailyConfig(as_of=as_of)
    work = work_dir or job_dir(spark, "daily_unseen_job")
    plan = plan_source(spark, source_dir, config)
    recs = recommend_unseen(stage_table(plan.similarity, "similarity"), plan.recent, n, config.stamp, positive=True)
    recs = replace_parquet(recs, f"{work}/runs/as_of={as_of}")
    KeyedStore(spark, f"{work}/users_recomm", keys=("recommid",)).write(recs)
    return recs


def training_similarity(
    spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, work_dir: str | None = None
) -> DataFrame:
    """The run's similarity table (co-occurrence over 60 days), written in place of the last one."""
    work = work_dir or job_dir(spark, "training_similarity")
    plan = plan_source(spark, source_dir, DailyConfig(as_of=as_of))
    return replace_parquet(plan.similarity, f"{work}/item_similarity")


def training_neighbours(
    spark: SparkSession,
    source_dir: str,
    as_of: str = DEFAULT_AS_OF,
    k: int = 8,
    work_dir: str | None = None,
) -> DataFrame:
    """Each game's ``k`` nearest neighbours over 60 days, written in place of the last table."""
    work = work_dir or job_dir(spark, "training_neighbours")
    plan = plan_source(spark, source_dir, DailyConfig(as_of=as_of, k=k))
    return replace_parquet(plan.neighbours, f"{work}/item_neighbours")


def users_without_recommendations(
    spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, k: int = 8
) -> DataFrame:
    """Recent devices the run leaves without recommendations, with their candidate count.

    A device gets ``floor(c / 2)`` rows from ``c`` candidates, so it is left out
    exactly when ``c <= 1``; that is decided from counts, without ranking.
    """
    plan = plan_source(spark, source_dir, DailyConfig(as_of=as_of, k=k))
    scores = score_candidates(plan.recent, plan.neighbours, 4)
    candidates = scores.groupBy("userid").agg(F.count("*").alias("n_candidates"))
    items = plan.recent.groupBy("userid").agg(F.count("*").alias("n_items"))
    return (
        items.join(candidates, "userid", "left")
        .select("userid", "n_items", F.coalesce("n_candidates", F.lit(0)).alias("n_candidates"))
        .where(F.col("n_candidates") <= 1)
    )


def recommendation_coverage(
    spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, k: int = 8
) -> DataFrame:
    """How much of the catalogue the daily run recommends, per game.

    One row per game of the training window: devices that have it
    (``n_devices``), devices it is recommended to (``n_recommended_to``, 0 if
    none) and its share of all recommendation rows.  Games never recommended
    show the run's popularity bias; their share of the catalogue is its
    coverage gap.
    """
    plan = plan_source(spark, source_dir, DailyConfig(as_of=as_of, k=k))
    games = plan.train.groupBy("itemid").agg(F.count("*").alias("n_devices"))
    recs = plan.recommendations.groupBy("itemid").agg(F.count("*").alias("n_recommended_to"))
    total = plan.recommendations.select(F.count("*").cast("double")).scalar()
    return games.join(recs, "itemid", "left").select(
        "itemid",
        "n_devices",
        F.coalesce("n_recommended_to", F.lit(0)).alias("n_recommended_to"),
        F.coalesce(F.try_divide(F.col("n_recommended_to").cast("double"), total), F.lit(0.0)).alias(
            "share_of_recommendations"
        ),
    )


def neighbour_drift(
    spark: SparkSession,
    source_dir: str,
    as_of: str = DEFAULT_AS_OF,
    previous: str = "2018-12-31",
    k: int = 8,
) -> DataFrame:
    """How much each game's neighbour list changed between two daily runs.

    One row per game with neighbours in either run: list sizes, neighbours in
    common and their Jaccard index (1 = unchanged).  A sudden drop flags
    games whose recommendations churn from one day to the next.
    """
    usage = load_usage(spark, source_dir, since=first_day(DailyConfig(as_of=min(as_of, previous))))
    now = plan_daily(usage, DailyConfig(as_of=as_of, k=k)).neighbours.select("itemid1", "itemid2")
    before = plan_daily(usage, DailyConfig(as_of=previous, k=k)).neighbours.select("itemid1", "itemid2")
    both = now.withColumn("_now", F.lit(1)).join(
        before.withColumn("_before", F.lit(1)), ["itemid1", "itemid2"], "full"
    )
    counts = both.groupBy("itemid1").agg(
        F.count("_now").alias("n_now"),
        F.count("_before").alias("n_before"),
        F.count(F.when(F.col("_now").isNotNull() & F.col("_before").isNotNull(), 1)).alias("n_common"),
    )
    union = F.col("n_now") + F.col("n_before") - F.col("n_common")
    return counts.select(
        F.col("itemid1").alias("itemid"),
        "n_now",
        "n_before",
        "n_common",
        (F.col("n_common").cast("double") / union).alias("jaccard"),
    )


def usage_shares_refresh(
    spark: SparkSession,
    source_dir: str,
    as_of: str = DEFAULT_AS_OF,
    days: int = 10,
    work_dir: str | None = None,
) -> DataFrame:
    """Replace the shares table with the last ``days`` days' shares and open-share pref."""
    work = work_dir or job_dir(spark, "usage_shares_refresh")
    usage = load_usage(spark, source_dir, since=dt.date.fromisoformat(as_of) - dt.timedelta(days=days))
    shares = open_share_pref(usage_shares(usage_window(usage, as_of, days)))
    return replace_parquet(shares, f"{work}/user_game_level")


def legacy_fixed_start_prefs_job(
    spark: SparkSession,
    source_dir: str,
    start_day: str = LEGACY_START,
    work_dir: str | None = None,
) -> DataFrame:
    """Older loader: play-time share times open share over every day since ``start_day``.

    Replaces the shares table (all share columns and the pref, NULL included)
    and returns the non-NULL preferences.
    """
    work = work_dir or job_dir(spark, "legacy_fixed_start_prefs_job")
    rows = filter_playtime(load_usage(spark, source_dir, since=start_day))
    table = replace_parquet(time_open_share_pref(usage_shares(rows)), f"{work}/user_game_level")
    return table.where(F.col("pref").isNotNull()).select("userid", "itemid", "pref")


@dataclass
class Holdout:
    """What was learned and recommended before a split day, and the usage from it on."""

    train: DataFrame
    #: All scored games of each recent user, of which the better half is recommended.
    candidates: DataFrame
    recommendations: DataFrame
    truth: DataFrame


def plan_holdout(
    spark: SparkSession, source_dir: str, split_day: str, train_days: int = 60, recent_days: int = 10, k: int = 8
) -> Holdout:
    """Learn and recommend before ``split_day`` from the usage log of a source folder."""
    first = dt.date.fromisoformat(split_day) - dt.timedelta(days=max(train_days, recent_days))
    return plan_usage_holdout(filter_playtime(load_usage(spark, source_dir, since=first)), split_day, train_days, recent_days, k)


def plan_usage_holdout(usage: DataFrame, split_day: str, train_days: int = 60, recent_days: int = 10, k: int = 8) -> Holdout:
    """``plan_holdout`` over usage within the play-time bounds, which may be summed by day; it is scanned once."""
    s = dt.date.fromisoformat(split_day)
    firsts = {"train": s - dt.timedelta(days=train_days), "recent": s - dt.timedelta(days=recent_days), "truth": s}
    windowed = windowed_open_share_prefs(usage, firsts, {"train": s, "recent": s})
    windowed = stage_table(windowed, "preferences")
    train, recent, truth = (window_prefs(windowed, name) for name in firsts)
    neighbours = stage_table(top_neighbours(item_similarity(train, "cooccurrence"), k), "neighbours")
    candidates = score_candidates(recent, neighbours, 4)
    return Holdout(train, candidates, recommend_from_neighbours(neighbours, recent, epoch_midnight(s)), truth)


def holdout_evaluation(
    spark: SparkSession,
    source_dir: str,
    split_day: str = "2018-12-22",
    train_days: int = 60,
    recent_days: int = 10,
    k: int = 8,
) -> DataFrame:
    """Out-of-sample metrics: learn and recommend before ``split_day``, score on usage from it on."""
    holdout = plan_holdout(spark, source_dir, split_day, train_days, recent_days, k)
    return precision_recall(holdout.recommendations, holdout.truth)


def method_comparison(
    spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, k: int = 8
) -> DataFrame:
    """In-sample metrics of the daily run for each similarity measure.

    The four measures come from one pair aggregation, written once; the measures
    other than co-occurrence are rounded to 6 places so rankings do not hang on
    summation order.
    """
    plan = plan_source(spark, source_dir, DailyConfig(as_of=as_of, k=k))
    measures = stage_table(similarity_all_measures(plan.train), "measures")
    columns = {
        "cooccurrence": ("cooccurrence", None),
        "cosine": ("cosine", 6),
        "euclidean": ("euclidean", 6),
        "logLikelihoodSimilar": ("log_likelihood", 6),
    }
    out = None
    for method, (column, places) in columns.items():
        sims = measures.where(F.col(column).isNotNull()).select(
            "itemid1", "itemid2", F.col(column).alias("similar")
        )
        sims = round_similarity(sims, places)
        neighbours = stage_table(top_neighbours(sims, k), f"neighbours_{method}")
        recs = recommend_from_neighbours(neighbours, plan.recent, plan.config.stamp)
        row = precision_recall(recs, plan.recent).select(F.lit(method).alias("method"), "*")
        out = row if out is None else out.unionByName(row)
    return out


def neighbour_count_sweep(
    spark: SparkSession,
    source_dir: str,
    as_of: str = DEFAULT_AS_OF,
    ks: tuple[int, ...] = (2, 4, 8, 16, 32),
) -> DataFrame:
    """In-sample metrics of the daily run for several neighbour counts.

    Neighbours are ranked once for the largest k; each smaller k takes a prefix
    of that ranking, which is the same set because ties are broken by id.
    """
    plan = plan_source(spark, source_dir, DailyConfig(as_of=as_of, k=max(ks)))
    out = None
    for k in ks:
        recs = recommend_from_neighbours(plan.neighbours.where(F.col("rank") <= k), plan.recent, plan.config.stamp)
        row = precision_recall(recs, plan.recent).select(F.lit(k).cast("int").alias("k"), "*")
        out = row if out is None else out.unionByName(row)
    return out


__all__ = [
    "DailyConfig",
    "DailyPlan",
    "daily_llr_recommend_job",
    "daily_recommend_job",
    "daily_recommend_metrics",
    "daily_unseen_job",
    "holdout_evaluation",
    "legacy_fixed_start_prefs_job",
    "method_comparison",
    "neighbour_drift",
    "recommendation_coverage",
    "neighbour_count_sweep",
    "plan_daily",
    "run_daily_job",
    "run_pipeline",
    "training_neighbours",
    "training_similarity",
    "users_without_recommendations",
    "usage_shares_refresh",
]
