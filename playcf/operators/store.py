"""Operations on recommendation records: merge, expiry, id migration, per-user views.

Records have ``recommid, userid, itemid, pref, timestamp``.  Batch winners are
picked with a grouped ``max`` over a struct, which combines map-side; the
merge itself is an anti join plus a union, the usual replacement for ``MERGE``
on plain Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playcf.functions.dates import epoch_midnight

RECORD_COLUMNS = ["recommid", "userid", "itemid", "pref", "timestamp"]
PAIR_KEY = ("userid", "itemid")


def latest_per_key(batch: DataFrame, keys=PAIR_KEY) -> DataFrame:
    """One record per key: the largest ``timestamp``, then the largest ``pref``.

    Remaining fields break exact ties, so the winner does not depend on order.
    """
    keys = list(keys)
    others = [c for c in RECORD_COLUMNS if c not in keys and c not in ("timestamp", "pref")]
    best = F.max(F.struct("timestamp", "pref", *others)).alias("_w")
    return batch.groupBy(*keys).agg(best).select(
        *[F.col(k) if k in keys else F.col(f"_w.{k}").alias(k) for k in RECORD_COLUMNS]
    )


def best_per_recommid(recs: DataFrame) -> DataFrame:
    """One record of a run per ``recommid``: the highest ``pref``, then the smallest ``userid`` and ``itemid``."""
    best = F.min(F.struct((-F.col("pref")).alias("_low"), "userid", "itemid", "pref", "timestamp")).alias("_w")
    return recs.groupBy("recommid").agg(best).select("recommid", *(f"_w.{c}" for c in RECORD_COLUMNS[1:]))


def upsert(stored: DataFrame, batch: DataFrame, keys=PAIR_KEY) -> DataFrame:
    """Merge ``batch`` into ``stored`` by ``keys``.

    Each key's winning new record replaces every stored record of that key
    (whatever its recommid); other stored records stay unchanged.  Applying the
    same batch to the result again changes nothing.
    """
    keys = list(keys)
    winners = latest_per_key(batch, keys)
    kept = stored.join(winners.select(*keys), keys, "left_anti")
    return kept.select(*RECORD_COLUMNS).unionByName(winners.select(*RECORD_COLUMNS))


def expiry_cutoff(as_of, days: int = 30) -> int:
    """Epoch seconds of midnight UTC on ``as_of`` minus ``days`` days."""
    return epoch_midnight(as_of) - int(days) * 86400


def expire(recs: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Keep records with ``timestamp >= expiry_cutoff(as_of, days)``."""
    return recs.where(F.col("timestamp") >= F.lit(expiry_cutoff(as_of, days)))


def expired(recs: DataFrame, as_of, days: int = 30) -> DataFrame:
    """The records that :func:`expire` drops, those without a timestamp too."""
    return recs.where(F.col("timestamp").isNull() | (F.col("timestamp") < F.lit(expiry_cutoff(as_of, days))))


def migrate_recommids(recs: DataFrame, sep: str = "_") -> DataFrame:
    """One record per (userid, itemid) with ``recommid = userid + sep + itemid``.

    Where a pair holds several documents the largest timestamp wins, then the
    largest pref, then the smallest recommid.
    """
    order = Window.partitionBy("userid", "itemid").orderBy(
        F.col("timestamp").desc(), F.col("pref").desc(), F.col("recommid").asc()
    )
    kept = recs.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") == 1)
    return kept.select(
        F.concat(F.col("userid"), F.lit(sep), F.col("itemid")).alias("recommid"),
        "userid",
        "itemid",
        "pref",
        "timestamp",
    )


def _stored_order():
    return Window.partitionBy("userid").orderBy(
        F.col("pref").desc(), F.col("itemid").asc(), F.col("recommid").asc()
    )


def top_n_stored(recs: DataFrame, n: int = 3) -> DataFrame:
    """Each user's ``n`` best stored records with their ``rank``; every document counts."""
    return recs.withColumn("rank", F.row_number().over(_stored_order())).where(F.col("rank") <= int(n))


def top_fraction_stored(recs: DataFrame, fraction: float = 0.5) -> DataFrame:
    """Each user's best ``floor(c * fraction)`` of ``c`` stored records, rows unchanged."""
    ordered = _stored_order()
    everyone = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        recs.withColumn("_c", F.count("*").over(everyone))
        .withColumn("_rank", F.row_number().over(ordered))
        .where(F.col("_rank") <= F.floor(F.col("_c") * F.lit(float(fraction))))
        .drop("_c", "_rank")
    )


def user_recommendation_lists(recs: DataFrame) -> DataFrame:
    """One serving row per user: items by score (then item id), scores, length, last update."""
    by_score = F.array_sort(
        F.collect_list(F.struct("pref", "itemid")),
        lambda l, r: F.when(l["pref"] > r["pref"], -1)
        .when(l["pref"] < r["pref"], 1)
        .when(l["itemid"] < r["itemid"], -1)
        .when(l["itemid"] > r["itemid"], 1)
        .otherwise(0),
    )
    return (
        recs.groupBy("userid")
        .agg(by_score.alias("_l"), F.max("timestamp").alias("updated"))
        .select(
            "userid",
            F.col("_l.itemid").alias("items"),
            F.col("_l.pref").alias("scores"),
            F.size("_l").alias("n_items"),
            "updated",
        )
    )


def recommid_collisions(pairs: DataFrame) -> DataFrame:
    """Legacy ids (user and item joined without separator) shared by several pairs.

    One row per colliding ``legacy_id`` with the number of distinct pairs and
    their separator-style ids, sorted.
    """
    distinct_pairs = pairs.select("userid", "itemid").distinct()
    return (
        distinct_pairs.groupBy(F.concat("userid", "itemid").alias("legacy_id"))
        .agg(
            F.count("*").alias("n_pairs"),
            F.sort_array(F.collect_list(F.concat("userid", F.lit("_"), "itemid"))).alias("pairs"),
        )
        .where(F.col("n_pairs") >= 2)
    )
