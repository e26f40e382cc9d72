"""Neighbour selection, candidate scoring and per-user ranking.

Ranking is deterministic: score descending, then item id ascending.  Top-k
selections use ``row_number() <= k`` with a literal ``k``, which Spark turns
into a ``WindowGroupLimit`` that trims each group map-side before the shuffle,
so one very popular item or heavy user never ships all its rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playcf.functions.rounding import exact_sum_of_rounded, round_half_even


def top_neighbours(sims: DataFrame, k: int) -> DataFrame:
    """The ``k`` most similar ``itemid2`` per ``itemid1``, ties by ``itemid2``; with ``rank``."""
    order = Window.partitionBy("itemid1").orderBy(F.col("similar").desc(), F.col("itemid2").asc())
    return (
        sims.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= int(k))
        .select("itemid1", "itemid2", "similar", "rank")
    )


def neighbour_lists(neighbours: DataFrame) -> DataFrame:
    """One row per ``itemid1``: neighbours and scores in rank order, and the list length.

    Lists are at most ``k`` long, so collecting them is bounded.
    """
    ranked = F.sort_array(F.collect_list(F.struct("rank", "itemid2", "similar")))
    return (
        neighbours.groupBy("itemid1")
        .agg(ranked.alias("_l"))
        .select(
            "itemid1",
            F.col("_l.itemid2").alias("neighbours"),
            F.col("_l.similar").alias("scores"),
            F.size("_l").alias("n"),
        )
    )


def score_candidates(prefs: DataFrame, sims: DataFrame, places: int | None = None) -> DataFrame:
    """Sparse product of preferences and similarities.

    For user u and item j reached through a link (i, j) from one of u's items
    i: ``pref = sum_i r(u, i) * sim(i, j)``.  With ``places`` each term is
    rounded half-even first and the sum is taken exactly, as the live
    recommender scores.  Items the user already has are included when reached.

    Each preference meets its item's links as one list and takes it along to the
    task of its user, where the lists are opened and the terms summed.  So the
    terms themselves, far more rows than preferences or links, are never shuffled.
    The fixed partition count keeps adaptive coalescing, which sees only the lists,
    from packing that output into a few tasks.
    """
    n = int(prefs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = sims.groupBy("itemid1").agg(F.collect_list(F.struct("itemid2", "similar")).alias("_links"))
    # Two plain arrays take half the room of an array of structs.
    links = links.select("itemid1", F.col("_links.itemid2").alias("_to"), F.col("_links.similar").alias("_by"))
    joined = prefs.select("userid", "itemid", "pref").join(links, F.col("itemid") == F.col("itemid1"))
    lists = joined.select("userid", F.col("pref").alias("_r"), "_to", "_by").repartition(n, "userid")
    term = F.col("_r") * F.col("similar")
    agg = exact_sum_of_rounded(term, places) if places is not None else F.sum(term)
    return (
        lists.select("userid", "_r", F.inline(F.arrays_zip("_to", "_by")).alias("itemid2", "similar"))
        .groupBy("userid", "itemid2")
        .agg(agg.alias("pref"))
        .select("userid", F.col("itemid2").alias("itemid"), "pref")
    )


def unseen_contenders(prefs: DataFrame, sims: DataFrame, n: int) -> DataFrame:
    """``userid, itemid`` pairs that include each user's ``n`` best unseen items, mostly without opening whole link lists.

    Preferences and similarities must not be negative or NULL.  Of a user's m items, the n + m
    closest neighbours of any one hold n unseen ones, which bounds the n-th best score from below.  An
    item that reaches the bound has a term of at least the bound's m-th part, so only links above a
    ``_cut`` below that are looked at; what an item may gain from the other links is less than ``_cut`` each.
    Links lie in chunks of 1, 2, 4, ... by falling similarity, so a user's few items meet few rows.
    """
    parts = int(prefs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_rank = Window.partitionBy("itemid1").orderBy(F.col("similar").desc())
    chunks = sims.withColumn("_rank", F.row_number().over(by_rank)).groupBy("itemid1", F.floor(F.log2("_rank")).alias("_chunk")).agg(
        F.min("_rank").alias("_first"), F.max("_rank").alias("_last"),
        F.min("similar").alias("_low"), F.max("similar").alias("_top"),
        F.collect_list(F.struct("itemid2", "similar")).alias("_links"),
    )
    own = prefs.select("userid", "itemid", F.col("pref").alias("_r"), F.count("*").over(Window.partitionBy("userid")).alias("_m"))
    same_item, reach = F.col("itemid") == F.col("itemid1"), F.col("_m") + n
    bounds = own.join(chunks.drop("_links"), same_item & (F.col("_first") <= reach) & (F.col("_last") >= reach))
    bounds = bounds.groupBy("userid").agg(F.max(F.col("_r") * F.col("_low")).alias("_best"))
    # The slack covers scores that tie when ranked on RANK_PLACES decimals, and summation order.
    least = F.greatest(F.coalesce("_best", F.lit(0.0)) * (1 - 1e-9) - 2 * 10.0**-RANK_PLACES, F.lit(0.0))
    own = own.join(bounds, "userid", "left").withColumn("_least", least).withColumn("_cut", F.col("_least") / (2 * F.col("_m") - 1))
    near = own.join(chunks.select("itemid1", "_top", "_links"), same_item & (F.col("_r") * F.col("_top") >= F.col("_cut")))
    near = near.withColumn("_links", F.filter("_links", lambda link: F.col("_r") * link["similar"] >= F.col("_cut")))
    near = near.select("userid", "_r", "_m", "_least", "_cut", F.col("_links.itemid2").alias("_to"), F.col("_links.similar").alias("_by"))
    terms = near.repartition(parts, "userid").select(
        "userid", "_r", "_m", "_least", "_cut", F.inline(F.arrays_zip("_to", "_by")).alias("itemid", "similar")
    )
    found = terms.groupBy("userid", "itemid").agg(
        F.sum(F.col("_r") * F.col("similar")).alias("_sum"), F.count("*").alias("_n"),
        *(F.max(c).alias(c) for c in ("_m", "_least", "_cut")),
    )
    most = F.col("_sum") + (F.col("_m") - F.col("_n")) * F.col("_cut")
    return found.where(most >= F.col("_least")).select("userid", "itemid")


def score_pairs(pairs: DataFrame, prefs: DataFrame, sims: DataFrame) -> DataFrame:
    """The unrounded scores that ``score_candidates`` gives, of these ``userid, itemid`` pairs only."""
    terms = pairs.select("userid", F.col("itemid").alias("itemid2")).join(
        prefs.select("userid", F.col("itemid").alias("itemid1"), "pref"), "userid"
    )
    scored = terms.join(sims, ["itemid1", "itemid2"]).groupBy("userid", "itemid2").agg(F.sum(F.col("pref") * F.col("similar")).alias("pref"))
    return scored.select("userid", F.col("itemid2").alias("itemid"), "pref")


def recommendation_reasons(recs: DataFrame, prefs: DataFrame, neighbours: DataFrame, places: int = 4) -> DataFrame:
    """For each recommendation, the user's item that adds most to its score, what it adds, and how many add to it.

    Terms are rounded as in ``score_candidates``; of equal ones the smaller item id counts.
    """
    links = neighbours.select("itemid1", "itemid2", "similar")
    joined = prefs.select("userid", "itemid", "pref").join(links, F.col("itemid") == F.col("itemid1"))
    terms = joined.select("userid", "itemid1", F.col("itemid2").alias("itemid"), round_half_even(F.col("pref") * F.col("similar"), places).alias("term"))
    most = F.min(F.struct((-F.col("term")).alias("low"), "itemid1", "term")).alias("most")
    reasons = terms.groupBy("userid", "itemid").agg(most, F.count("*").alias("n_reasons"))
    return recs.select("userid", "itemid", "pref").join(reasons, ["userid", "itemid"]).select(
        "userid", "itemid", "pref", F.col("most.itemid1").alias("reason_itemid"), F.col("most.term").alias("reason_pref"), "n_reasons"
    )


def exclude_seen(scores: DataFrame, prefs: DataFrame) -> DataFrame:
    """Drop candidates the user already has a preference row for, even at 0.

    A user's items come as one list, so scores that are partitioned by user stay where they are.
    """
    seen = prefs.groupBy("userid").agg(F.collect_set("itemid").alias("_seen")).hint("shuffle_hash")
    is_seen = F.coalesce(F.array_contains("_seen", F.col("itemid")), F.lit(False))
    return scores.join(seen, "userid", "left").where(~is_seen).select(*scores.columns)


# Unrounded scores are ranked on this many decimals, so that candidates whose
# scores are equal up to summation-order noise tie and fall back to item order.
RANK_PLACES = 9


def _rank_key(places: int | None):
    """The score, or (for non-negative scores) its value in units of 10**-places, rounded.

    Plain double arithmetic: no decimal conversion on the ranking path.
    """
    if places is None:
        return F.col("pref")
    return F.floor(F.col("pref") * F.lit(float(10**places)) + F.lit(0.5))


def _by_score(rank_places: int | None = None):
    key = _rank_key(rank_places)
    return Window.partitionBy("userid").orderBy(key.desc(), F.col("itemid").asc())


def top_n_per_user(scores: DataFrame, n: int, rank_places: int | None = None) -> DataFrame:
    """The ``n`` best candidates per user (all if fewer).

    ``rank_places`` ranks on scores rounded to that many decimals; the output
    keeps the exact score.
    """
    return (
        scores.withColumn("_rank", F.row_number().over(_by_score(rank_places)))
        .where(F.col("_rank") <= int(n))
        .drop("_rank")
    )


def top_fraction_per_user(scores: DataFrame, fraction: float = 0.5) -> DataFrame:
    """The best ``floor(c * fraction)`` of each user's ``c`` candidates.

    The count uses the rank's ordering with a whole-partition frame, so both
    are computed by one window operator over one sort.
    """
    ordered = _by_score()
    everyone = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    keep = F.floor(F.col("_c") * F.lit(float(fraction)))
    return (
        scores.withColumn("_c", F.count("*").over(everyone))
        .withColumn("_rank", F.row_number().over(ordered))
        .where(F.col("_rank") <= keep)
        .drop("_c", "_rank")
    )


def stamp_recommendations(scores: DataFrame, run_ts: int, sep: str = "_") -> DataFrame:
    """Add ``recommid = userid + sep + itemid`` and ``timestamp = run_ts`` (epoch seconds).

    ``sep=""`` gives the legacy ids, which collide (``1`` + ``23`` = ``12`` + ``3``).
    """
    return scores.select(
        F.concat(F.col("userid").cast("string"), F.lit(sep), F.col("itemid").cast("string")).alias(
            "recommid"
        ),
        "userid",
        "itemid",
        F.col("pref").cast("double").alias("pref"),
        F.lit(int(run_ts)).cast("long").alias("timestamp"),
    )


def recommend_from_neighbours(
    neighbours: DataFrame,
    prefs: DataFrame,
    run_ts: int,
    fraction: float = 0.5,
    places: int = 4,
    sep: str = "_",
) -> DataFrame:
    """Score candidates through ranked neighbours and keep each user's better ``fraction``."""
    scores = score_candidates(prefs, neighbours, places)
    return stamp_recommendations(top_fraction_per_user(scores, fraction), run_ts, sep)


def recommend_top_half(
    sims: DataFrame,
    prefs: DataFrame,
    k: int,
    run_ts: int,
    fraction: float = 0.5,
    places: int = 4,
    sep: str = "_",
) -> DataFrame:
    """The live recommender.

    Keeps ``k`` neighbours per item, scores candidates with per-term rounding,
    keeps the better ``fraction`` of each user's candidates (seen items stay),
    and stamps the records.  A user whose items have no neighbours gets nothing.
    """
    neighbours = top_neighbours(sims, k)
    return recommend_from_neighbours(neighbours, prefs, run_ts, fraction, places, sep)


def recommend_unseen(
    sims: DataFrame, prefs: DataFrame, n: int, run_ts: int, sep: str = "_", positive: bool = False
) -> DataFrame:
    """Top ``n`` new items per user, scored over all neighbours without rounding.

    Scores equal to ``RANK_PLACES`` decimals tie and are ordered by item id.  ``positive`` says that
    no preference or similarity is negative or NULL; then only items that can be among the ``n`` are scored.
    """
    scores = score_pairs(unseen_contenders(prefs, sims, n), prefs, sims) if positive else score_candidates(prefs, sims)
    scores = exclude_seen(scores, prefs)
    return stamp_recommendations(top_n_per_user(scores, n, RANK_PLACES), run_ts, sep)
