"""Resumable multi-day jobs: a backfill of daily runs, and pair counts over a sliding window.

Both jobs record every completed day in their work folder and skip completed
days when restarted, so a stop (or a lost driver) costs at most the day in
flight, and no day is written twice.  Per-day outputs are written tables that
later steps read back, which also keeps lineage short.

Both also notice when the log has grown between two runs.  Windows have no upper
bound, so new rows change every date: the backfill starts anew, from one
aggregation of the log for all dates, and the pair counts take in what the new
rows add.
"""

from __future__ import annotations

import datetime as dt
import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playcf.operators.filters import filter_lookback, filter_playtime
from playcf.operators.preferences import prefs_by_first_day
from playcf.operators.similarity import moved_pair_counts, pair_counts_by_last_day, pair_sums
from playcf.plans.daily import DEFAULT_AS_OF, DailyConfig, load_usage, plan_from_prefs
from playcf.session import job_dir
from playcf.sinks.snapshots import list_names, path_exists, read_marker, write_marker
from playcf.sources.tables import read_play_log


# Backfill dates that run at the same time: one date's short steps leave most of a cluster idle.
DATES_AT_ONCE = 6


def _days(first: str, last: str) -> list[dt.date]:
    a, b = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


def log_state(spark: SparkSession, source_dir: str) -> str:
    """Names the log's contents by its rows and its latest arrival, so that added rows give another name."""
    n, last = read_play_log(spark, source_dir).agg(F.count("*"), F.unix_micros(F.max("ingest_ts"))).first()
    return f"log-{n}-{last or 0}"


_PREFS = T.StructType(
    [
        T.StructField("userid", T.StringType()),
        T.StructField("itemid", T.StringType()),
        T.StructField("pref", T.DoubleType()),
        T.StructField("first_day", T.DateType()),
    ]
)


def _window_prefs(spark: SparkSession, source_dir: str, first_days: list[dt.date], path: str) -> DataFrame:
    """The preferences of all windows, one partition per first day, from one aggregation of the log."""
    if not path_exists(spark, f"{path}/_SUCCESS"):
        rows = filter_playtime(filter_lookback(load_usage(spark, source_dir, since=min(first_days)), min(first_days), 0))
        prefs = prefs_by_first_day(rows, first_days)
        prefs.hint("rebalance", F.col("first_day")).write.mode("overwrite").partitionBy("first_day").parquet(path)
    return spark.read.schema(_PREFS).parquet(path)


def recommend_backfill(
    spark: SparkSession,
    source_dir: str,
    first_day: str = "2018-12-02",
    last_day: str = DEFAULT_AS_OF,
    k: int = 8,
    work_dir: str | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Daily runs for every ``as_of`` from ``first_day`` to ``last_day``, one partition per day.

    Each date uses its own 60- and 10-day windows and ``run_ts`` = midnight UTC
    of that date.  The log is aggregated once for all of them, and ``DATES_AT_ONCE``
    dates run at a time, earlier ones first.  A completed date has a marker under
    ``_completed``; a rerun in the same ``work_dir`` runs only dates without one, unless the log has grown since: then all dates are
    redone, beside the old ones.  A date's partition is overwritten before its
    marker is written, so an interrupted date is simply redone.  ``stop_after``
    ends the run after that many new dates (for planned pauses); the result then
    holds the completed dates.
    """
    work = f"{work_dir or job_dir(spark, 'recommend_backfill')}/{log_state(spark, source_dir)}"
    days = _days(first_day, last_day)
    config = DailyConfig(k=k)
    firsts = {d: tuple(d - dt.timedelta(days=n) for n in (config.train_days, config.recent_days)) for d in days}
    windows = f"{work}/preferences/{first_day}_{last_day}"
    prefs = _window_prefs(spark, source_dir, [f for pair in firsts.values() for f in pair], windows)
    done = set(list_names(spark, f"{work}/_completed"))
    out = f"{work}/recommendations"

    def run(day: dt.date) -> None:
        train, recent = (prefs.where(F.col("first_day") == F.lit(f)).drop("first_day") for f in firsts[day])
        plan = plan_from_prefs(train, recent, DailyConfig(as_of=day.isoformat(), k=k))
        plan.recommendations.write.mode("overwrite").parquet(f"{out}/as_of={day.isoformat()}")
        write_marker(spark, f"{work}/_completed/{day.isoformat()}", day.isoformat())

    pending = [day for day in days if day.isoformat() not in done][:stop_after]
    with ThreadPoolExecutor(DATES_AT_ONCE) as pool:
        list(pool.map(run, pending))
    done.update(day.isoformat() for day in pending)
    finished = [f"{out}/as_of={d.isoformat()}" for d in days if d.isoformat() in done]
    result = spark.read.option("basePath", out).parquet(*finished)
    return result.select(
        F.col("as_of").cast("date").alias("as_of"), "recommid", "userid", "itemid", "pref", "timestamp"
    )


# Sliding-window pair counts

_HALF = T.StructType(
    [
        T.StructField("itemid1", T.StringType()),
        T.StructField("itemid2", T.StringType()),
        T.StructField("n_shared", T.LongType()),
    ]
)
_ITEMS = T.StructType([T.StructField("itemid", T.StringType()), T.StructField("n", T.LongType())])


def _presence(spark: SparkSession, source_dir: str, first_cutoff: dt.date, path: str) -> DataFrame:
    """Per (device, game): the last day it qualifies (in bounds, ids non-NULL), from ``first_cutoff``.

    A device keeps a game in the window of cutoff ``c`` exactly while
    ``last_day >= c``; windows have no upper bound, so moving the cutoff a day
    later only ever removes presences.
    """
    if not path_exists(spark, f"{path}/_SUCCESS"):
        rows = filter_playtime(filter_lookback(load_usage(spark, source_dir, since=first_cutoff), first_cutoff, 0))
        rows = rows.where(F.col("userid").isNotNull() & F.col("itemid").isNotNull())
        rows.groupBy("userid", "itemid").agg(F.max("day").alias("last_day")).write.mode(
            "overwrite"
        ).parquet(path)
    return spark.read.parquet(path)


def _full_count(presence: DataFrame, cutoff: dt.date) -> tuple[DataFrame, DataFrame]:
    alive = presence.where(F.col("last_day") >= F.lit(cutoff)).select(
        "userid", "itemid", F.lit(1.0).alias("pref")
    )
    half = pair_sums(alive).select("itemid1", "itemid2", "n_shared")
    items = alive.groupBy("itemid").agg(F.count("*").alias("n"))
    return half, items


def _moved_counts(alive: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs and games by how many devices come or go with the rows of ``alive`` that ``moved``."""
    items = alive.where("moved").groupBy("itemid").agg(F.count("*").alias("n_moved"))
    return moved_pair_counts(alive), items


def _by_last_day(spark: SparkSession, presence: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Pairs and games by the last day on which devices have them, one partition per day.

    Each pair of a device's games is formed once here, however many days the window moves.
    """
    tables = {"pairs": pair_counts_by_last_day(presence), "items": presence.groupBy("itemid", "last_day").agg(F.count("*").alias("n"))}
    for name, table in tables.items():
        if not path_exists(spark, f"{path}/{name}/_SUCCESS"):
            table.hint("rebalance", F.col("last_day")).write.mode("overwrite").partitionBy("last_day").parquet(f"{path}/{name}")
    day = T.StructField("last_day", T.DateType())
    pairs, items = (spark.read.schema(T.StructType([*kind.fields, day])).parquet(f"{path}/{name}") for name, kind in (("pairs", _HALF), ("items", _ITEMS)))
    return pairs, items


def _day_delta(by_last_day: tuple[DataFrame, DataFrame], dropped_day: dt.date) -> tuple[DataFrame, DataFrame]:
    """Pairs and items whose last shared day is ``dropped_day`` (they leave the window)."""
    pairs, items = (table.where(F.col("last_day") == F.lit(dropped_day)).drop("last_day") for table in by_last_day)
    return pairs.withColumnRenamed("n_shared", "n_drop"), items.withColumnRenamed("n", "n_drop")


def _with_arrivals(
    state: tuple[DataFrame, DataFrame], before: DataFrame, now: DataFrame, cutoff: dt.date
) -> tuple[DataFrame, DataFrame]:
    """The counts of ``state`` plus what the log's new rows add to the window from ``cutoff`` on."""
    old, new = (p.where(F.col("last_day") >= F.lit(cutoff)).select("userid", "itemid") for p in (before, now))
    alive = new.join(old.withColumn("_old", F.lit(True)), ["userid", "itemid"], "left")
    pairs, items = _moved_counts(alive.select("userid", "itemid", F.col("_old").isNull().alias("moved")))
    half = state[0].unionByName(pairs.withColumnRenamed("n_moved", "n_shared")).groupBy("itemid1", "itemid2")
    games = state[1].unionByName(items.withColumnRenamed("n_moved", "n")).groupBy("itemid")
    return half.agg(F.sum("n_shared").alias("n_shared")), games.agg(F.sum("n").alias("n"))


def _subtract(half: DataFrame, items: DataFrame, dpairs: DataFrame, ditems: DataFrame):
    """Counts minus summed drops; pairs and games that reach zero disappear."""
    dpairs = dpairs.groupBy("itemid1", "itemid2").agg(F.sum("n_drop").alias("n_drop"))
    ditems = ditems.groupBy("itemid").agg(F.sum("n_drop").alias("n_drop"))
    half = (
        half.join(dpairs, ["itemid1", "itemid2"], "left")
        .select("itemid1", "itemid2", (F.col("n_shared") - F.coalesce("n_drop", F.lit(0))).alias("n_shared"))
        .where(F.col("n_shared") > 0)
    )
    items = (
        items.join(ditems, "itemid", "left")
        .select("itemid", (F.col("n") - F.coalesce("n_drop", F.lit(0))).alias("n"))
        .where(F.col("n") > 0)
    )
    return half, items


_DROP_PAIRS = T.StructType(_HALF.fields[:2] + [T.StructField("n_drop", T.LongType())])
_DROP_ITEMS = T.StructType([T.StructField("itemid", T.StringType()), T.StructField("n_drop", T.LongType())])


def counts_state(spark: SparkSession, work: str, day: dt.date) -> tuple[DataFrame, DataFrame]:
    """Half pair counts and game counts after ``day`` of a sliding-count run in ``work``.

    The state is the last full snapshot on or before ``day`` minus the daily
    drops recorded after it.
    """
    progress = json.loads(read_marker(spark, f"{work}/progress") or "{}")
    latest, folder = max((b for b in progress["bases"] if b[0] <= day.isoformat()), key=lambda b: b[0])
    base = dt.date.fromisoformat(latest)
    half = spark.read.schema(_HALF).parquet(f"{work}/base/{folder}/pairs")
    items = spark.read.schema(_ITEMS).parquet(f"{work}/base/{folder}/items")
    later = [base + dt.timedelta(days=i) for i in range(1, (day - base).days + 1)]
    if not later:
        return half, items
    dpairs = spark.read.schema(_DROP_PAIRS).parquet(*[f"{work}/delta/{d.isoformat()}/pairs" for d in later])
    ditems = spark.read.schema(_DROP_ITEMS).parquet(*[f"{work}/delta/{d.isoformat()}/items" for d in later])
    return _subtract(half, items, dpairs, ditems)


def incremental_cooccurrence_counts(
    spark: SparkSession,
    source_dir: str,
    first_as_of: str = "2018-11-03",
    last_as_of: str = DEFAULT_AS_OF,
    days: int = 60,
    work_dir: str | None = None,
    stop_after: int | None = None,
    compact_every: int = 7,
) -> DataFrame:
    """Shared-device counts per game pair over a 60-day window, stepped one day at a time.

    The first day is a full count, written as a snapshot.  All pairs are counted by
    the last day that devices have them, once for each state of the log.  Each later day
    records only the counts that leave the window (pairs whose last shared day
    is the day that drops out), which is small next to the whole table; every
    ``compact_every`` days the running state is written as a new snapshot.  The
    counts after any completed day are the last snapshot minus the later daily
    drops (``counts_state``).  ``progress`` records the last completed day and
    the snapshots, so a rerun in the same ``work_dir`` resumes after the last
    completed day.  If the log has grown since, the pairs that its new rows add
    are counted first and join the state as a new snapshot.  ``stop_after`` ends
    the run after that many new days.

    Returns the final state: ordered pairs with ``n_shared``, ``n_1``, ``n_2``.
    """
    work = work_dir or job_dir(spark, "incremental_cooccurrence_counts")
    steps = _days(first_as_of, last_as_of)
    cutoffs = {d: d - dt.timedelta(days=days) for d in steps}
    progress = json.loads(read_marker(spark, f"{work}/progress") or "{}")
    done_day = dt.date.fromisoformat(progress["done"]) if progress.get("done") else None
    bases = list(progress.get("bases", []))
    log = log_state(spark, source_dir)
    presence = _presence(spark, source_dir, cutoffs[steps[0]], f"{work}/presence/{log}")
    by_last_day = _by_last_day(spark, presence, f"{work}/last_days/{log}")

    def record(day: dt.date) -> None:
        write_marker(spark, f"{work}/progress", json.dumps({"done": day.isoformat(), "bases": bases, "log": log}))

    def snapshot(state: tuple[DataFrame, DataFrame], day: dt.date) -> None:
        folder = f"{day.isoformat()}/{log}"
        for name, table in zip(("pairs", "items"), state, strict=True):
            table.write.mode("overwrite").parquet(f"{work}/base/{folder}/{name}")
        bases.insert(0, [day.isoformat(), folder])

    if done_day is not None and progress["log"] != log:
        before = spark.read.parquet(f"{work}/presence/{progress['log']}")
        snapshot(_with_arrivals(counts_state(spark, work, done_day), before, presence, done_day - dt.timedelta(days=days)), done_day)
        record(done_day)

    new_days = 0
    for i, day in enumerate(steps):
        if done_day is not None and day <= done_day:
            continue
        if stop_after is not None and new_days >= stop_after:
            break
        if done_day is None:
            snapshot(_full_count(presence, cutoffs[day]), day)
        else:
            dpairs, ditems = _day_delta(by_last_day, cutoffs[done_day])
            dpairs.write.mode("overwrite").parquet(f"{work}/delta/{day.isoformat()}/pairs")
            ditems.write.mode("overwrite").parquet(f"{work}/delta/{day.isoformat()}/items")
            if i % compact_every == 0:
                record(day)
                snapshot(counts_state(spark, work, day), day)
        record(day)
        done_day = day
        new_days += 1

    half, items = counts_state(spark, work, done_day)
    return counts_view(half, items)


def counts_view(half: DataFrame, items: DataFrame) -> DataFrame:
    """Ordered pairs of a half pair-count state, with both games' device counts."""
    fwd = half.select("itemid1", "itemid2", "n_shared")
    back = half.select(F.col("itemid2").alias("itemid1"), F.col("itemid1").alias("itemid2"), "n_shared")
    n1 = items.select(F.col("itemid").alias("itemid1"), F.col("n").alias("n_1"))
    n2 = items.select(F.col("itemid").alias("itemid2"), F.col("n").alias("n_2"))
    return fwd.unionByName(back).join(n1, "itemid1").join(n2, "itemid2").select(
        "itemid1", "itemid2", "n_shared", "n_1", "n_2"
    )
