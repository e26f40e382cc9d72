"""Item-to-item similarity from a sparse preference table.

Every measure is a function of per-pair sums over shared users (count, dot
product, squared difference) and per-item sums over all users (user count,
squared norm).  One pair aggregation serves all four measures; Catalyst prunes
the sums a measure does not read.

Cost is ``sum(d_u ** 2)`` over users with ``d_u`` items, so the plan is built to
keep that work spread out:

* per-item sums are joined onto the preference rows *before* pairs are formed,
  so the (large) pair table is aggregated once and never joined;
* a user with many items is split into blocks of about ``block_items`` items,
  and each block pair of that user becomes its own join key, so one heavy
  device (a shared placeholder id, say) is spread over many tasks instead of
  producing all its pairs in one;
* pairs are formed for ``itemid1 < itemid2`` only and mirrored at the end;
* the pair aggregation combines map-side, inside the join's stage.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playcf.functions.llr import squash, with_g_squared

log = logging.getLogger(__name__)

# Items per block when a heavy user's items are split across tasks.
BLOCK_ITEMS = 2048
# Ordered pairs that one task counts in memory when pairs are counted item by item.
PAIRS_PER_TASK = 2_000_000
# Items with more users than this have their pairs summed before they are shuffled.
POPULAR_USERS = 100_000


def shuffle_partitions(df: DataFrame) -> int:
    """The session's shuffle parallelism, for joins whose output outgrows their input."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def item_stats(prefs: DataFrame) -> DataFrame:
    """Per item: users with a row (pref 0 included) and the squared norm; plus ``n_all``.

    ``n_all`` is the number of distinct users in ``prefs``, attached through a
    scalar subquery that Spark evaluates once.
    """
    n_all = prefs.select(F.count_distinct("userid")).scalar()
    return (
        prefs.groupBy("itemid")
        .agg(F.count("*").alias("n_users"), F.sum(F.col("pref") * F.col("pref")).alias("sum_sq"))
        .withColumn("n_all", n_all)
    )


def _per_item(prefs: DataFrame) -> DataFrame:
    return prefs.groupBy("itemid").agg(
        F.count("*").alias("_n"), F.sum(F.col("pref") * F.col("pref")).alias("_q")
    )


def pair_sums(prefs: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Half pair table (``itemid1 < itemid2``) with pair sums and both items' sums."""
    with_item = prefs.join(_per_item(prefs), "itemid")
    degree = F.count("*").over(Window.partitionBy("userid"))
    blocks = F.greatest(F.lit(1), F.ceil(degree / F.lit(block_items))).cast("int")
    rows = with_item.withColumn("_nb", blocks).withColumn(
        "_blk", F.pmod(F.xxhash64("itemid"), F.col("_nb")).cast("int")
    )
    every_block = F.explode(F.sequence(F.lit(0), F.col("_nb") - 1))
    left = rows.select(
        "userid",
        F.col("itemid").alias("itemid1"),
        F.col("pref").alias("_r1"),
        F.col("_n").alias("_n1"),
        F.col("_q").alias("_q1"),
        F.col("_blk").alias("_bl"),
        every_block.alias("_br"),
    )
    right = rows.select(
        "userid",
        F.col("itemid").alias("itemid2"),
        F.col("pref").alias("_r2"),
        F.col("_n").alias("_n2"),
        F.col("_q").alias("_q2"),
        every_block.alias("_bl"),
        F.col("_blk").alias("_br"),
    )
    # The pair join's output is far larger than its input, which adaptive
    # execution cannot see; an explicit partition count keeps it from being
    # coalesced into a few tasks.  Both sides share the partitioning, so the
    # join itself adds no exchange.
    keys = ["userid", "_bl", "_br"]
    n = shuffle_partitions(prefs)
    pairs = left.repartition(n, *keys).join(right.repartition(n, *keys), keys)
    pairs = pairs.where(F.col("itemid1") < F.col("itemid2"))
    diff = F.col("_r1") - F.col("_r2")
    return pairs.groupBy("itemid1", "itemid2").agg(
        F.count("*").alias("n_shared"),
        F.sum(F.col("_r1") * F.col("_r2")).alias("dot"),
        F.sum(diff * diff).alias("sq_diff"),
        F.max("_n1").alias("n_1"),
        F.max("_n2").alias("n_2"),
        F.max("_q1").alias("q_1"),
        F.max("_q2").alias("q_2"),
    )


def pair_tasks(prefs: DataFrame) -> int:
    """How many tasks ``pair_counts_by_item`` needs, from the number of pairs in ``prefs`` (read once for it)."""
    pairs = prefs.groupBy("userid").agg(F.count("*").alias("n")).agg(F.sum(F.col("n") * F.col("n"))).first()[0]
    return max(shuffle_partitions(prefs), -(-(pairs or 0) // PAIRS_PER_TASK))


def pair_counts_by_item(prefs: DataFrame, tasks: int, popular: int = POPULAR_USERS) -> DataFrame:
    """Ordered pairs of items with ``n_shared``, ``n_1`` and ``n_2``, for catalogues whose pairs hardly repeat.

    Summing such pairs before the shuffle saves nothing.  Instead each item gets the
    lists of its users' items, a few bytes per pair, and its pairs are counted where the
    lists arrive.  All pairs of an ``itemid1`` end up in one task, so a ranking per item
    shuffles at most its best rows.  The pairs of an item with over ``popular`` users do repeat:
    they are summed where the users are, so no task receives all those lists.
    """
    sized = prefs.where("userid is not null").join(prefs.groupBy("itemid").agg(F.count("*").cast("int").alias("n")), "itemid")
    # Sorted by user count, equal counts lie side by side and compress well.
    baskets = sized.groupBy("userid").agg(F.sort_array(F.collect_list(F.struct("n", "itemid"))).alias("_own")).where(F.size("_own") > 1)
    lists = baskets.select("_own", F.col("_own.itemid").alias("_items"), F.col("_own.n").alias("_ns"))
    lists = lists.select(F.explode("_own").alias("_one"), "_items", "_ns")
    lists = lists.select(F.col("_one.itemid").alias("itemid1"), F.col("_one.n").alias("n_1"), "_items", "_ns")

    def counted(rows: DataFrame) -> DataFrame:
        pairs = rows.select("itemid1", "n_1", F.inline(F.arrays_zip("_items", "_ns")).alias("itemid2", "n_2"))
        pairs = pairs.where(F.col("itemid1") != F.col("itemid2"))
        return pairs.groupBy("itemid1", "itemid2").agg(F.count("*").alias("n_shared"), F.max("n_1").alias("n_1"), F.max("n_2").alias("n_2"))

    rare = counted(lists.where(F.col("n_1") <= popular).repartition(tasks, "itemid1"))
    return rare.unionByName(counted(lists.where(F.col("n_1") > popular)))


def moved_pair_counts(presence: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Per unordered pair of items, the users who have both and of whose two rows one at least ``moved``.

    ``presence`` has one row per (userid, itemid).  Users with many items are split
    into blocks as in ``pair_sums``; those without a moved row go no further.
    """
    per_user = Window.partitionBy("userid")
    blocks = F.greatest(F.lit(1), F.ceil(F.count("*").over(per_user) / F.lit(block_items))).cast("int")
    rows = presence.withColumn("_nb", blocks).withColumn("_any", F.max("moved").over(per_user)).where("_any")
    rows = rows.withColumn("_blk", F.pmod(F.xxhash64("itemid"), F.col("_nb")).cast("int"))
    every_block = F.explode(F.sequence(F.lit(0), F.col("_nb") - 1))
    left = rows.where("moved").select("userid", F.col("itemid").alias("_a"), F.col("_blk").alias("_bl"), every_block.alias("_br"))
    right = rows.select("userid", F.col("itemid").alias("_b"), "moved", every_block.alias("_bl"), F.col("_blk").alias("_br"))
    keys, n = ["userid", "_bl", "_br"], shuffle_partitions(presence)
    pairs = left.repartition(n, *keys).join(right.repartition(n, *keys), keys)
    pairs = pairs.where((F.col("_a") != F.col("_b")) & (~F.col("moved") | (F.col("_a") < F.col("_b"))))
    return pairs.groupBy(F.least("_a", "_b").alias("itemid1"), F.greatest("_a", "_b").alias("itemid2")).agg(F.count("*").alias("n_moved"))


def pair_counts_by_last_day(presence: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Per unordered pair of items and day, the users for whom it is the last day with both (``n_shared``).

    ``presence`` has one row per (userid, itemid) with its ``last_day``.  Users with many items
    are split into blocks as in ``pair_sums``.
    """
    blocks = F.greatest(F.lit(1), F.ceil(F.count("*").over(Window.partitionBy("userid")) / F.lit(block_items))).cast("int")
    rows = presence.withColumn("_nb", blocks).withColumn("_blk", F.pmod(F.xxhash64("itemid"), F.col("_nb")).cast("int"))
    every_block = F.explode(F.sequence(F.lit(0), F.col("_nb") - 1))
    left = rows.select("userid", F.col("itemid").alias("itemid1"), F.col("last_day").alias("_d1"), F.col("_blk").alias("_bl"), every_block.alias("_br"))
    right = rows.select("userid", F.col("itemid").alias("itemid2"), F.col("last_day").alias("_d2"), every_block.alias("_bl"), F.col("_blk").alias("_br"))
    keys, n = ["userid", "_bl", "_br"], shuffle_partitions(presence)
    pairs = left.repartition(n, *keys).join(right.repartition(n, *keys), keys).where("itemid1 < itemid2")
    return pairs.groupBy("itemid1", "itemid2", F.least("_d1", "_d2").alias("last_day")).agg(F.count("*").alias("n_shared"))


def item_pair_stats(prefs: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Per unordered pair of items sharing users: ``n_shared``, ``dot``, ``sq_diff``.

    ``itemid1 < itemid2``; only users with both items count.  Preferences must
    have one row per (userid, itemid).
    """
    return pair_sums(prefs, block_items).select(
        "itemid1", "itemid2", "n_shared", "dot", "sq_diff"
    )


def cooccurrence_expr() -> Column:
    """k / sqrt(n_i * n_j), counts as 64-bit, product in double."""
    return F.col("n_shared") / F.sqrt(F.col("n_1").cast("double") * F.col("n_2").cast("double"))


def cosine_expr() -> Column:
    """dot / sqrt(q_i * q_j); NULL when either norm is 0."""
    denom = F.sqrt(F.col("q_1") * F.col("q_2"))
    return F.when((F.col("q_1") != 0) & (F.col("q_2") != 0), F.col("dot") / denom)


def euclidean_expr() -> Column:
    """k / (1 + sqrt(sum of squared differences over shared users))."""
    return F.col("n_shared") / (F.lit(1.0) + F.sqrt(F.col("sq_diff")))


def with_log_likelihood(half: DataFrame, n_all: Column, out: str = "log_likelihood") -> DataFrame:
    """Add ``out`` = 1 - 1 / (1 + G2) of each pair's 2x2 table of user counts.

    k11 = k, k12 = n_j - k, k21 = n_i - k, k22 = N - n_i - n_j + k.
    """
    k = F.col("n_shared")
    cells = half.withColumn("_n_all", n_all).select(
        "*",
        k.alias("_k11"),
        (F.col("n_2") - k).alias("_k12"),
        (F.col("n_1") - k).alias("_k21"),
        (F.col("_n_all") - F.col("n_1") - F.col("n_2") + k).alias("_k22"),
    )
    scored = with_g_squared(cells, "_k11", "_k12", "_k21", "_k22", out="_llr")
    return scored.withColumn(out, squash(F.col("_llr"))).drop("_n_all", "_k11", "_k12", "_k21", "_k22", "_llr")


def mirror(half: DataFrame, value_cols: list[str]) -> DataFrame:
    """Emit each ``itemid1 < itemid2`` row in both directions."""
    fields = [F.col(c) for c in value_cols]
    fwd = F.struct(F.col("itemid1").alias("itemid1"), F.col("itemid2").alias("itemid2"), *fields)
    back = F.struct(F.col("itemid2").alias("itemid1"), F.col("itemid1").alias("itemid2"), *fields)
    return half.select(F.inline(F.array(fwd, back)))


def _similarity(
    prefs: DataFrame, expr: Column, block_items: int, keep: Column | None = None
) -> DataFrame:
    """Mirror ``expr`` over the pair table; ``keep`` is a cheap condition on the pair sums.

    Filtering on the pair sums, not on the computed value, keeps Spark from
    evaluating a long expression twice (once in the filter, once in the projection).
    """
    half = pair_sums(prefs, block_items)
    if keep is not None:
        half = half.where(keep)
    return mirror(half.select("itemid1", "itemid2", expr.alias("similar")), ["similar"])


def _nonzero_norms() -> Column:
    return (F.col("q_1") != 0) & (F.col("q_2") != 0)


def sim_cooccurrence(prefs: DataFrame, block_items: int = BLOCK_ITEMS, tasks: int | None = None) -> DataFrame:
    """Normalised co-occurrence k / sqrt(n_i * n_j); preference values play no part.

    With ``tasks`` (see ``pair_tasks``) pairs are counted item by item, which suits catalogues whose pairs hardly repeat.
    """
    if tasks:
        return pair_counts_by_item(prefs, tasks).select("itemid1", "itemid2", cooccurrence_expr().alias("similar"))
    return _similarity(prefs, cooccurrence_expr(), block_items)


def sim_cosine(prefs: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Cosine of the items' preference vectors; items with zero norm give no rows."""
    return _similarity(prefs, cosine_expr(), block_items, keep=_nonzero_norms())


def sim_euclidean(prefs: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Overlap damped by distance over shared users; can exceed 1."""
    return _similarity(prefs, euclidean_expr(), block_items)


def sim_log_likelihood(prefs: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Log-likelihood-ratio similarity; N counts every distinct user, single-item ones too.

    Pair counts are never negative here, so every pair has a value.
    """
    n_all = prefs.select(F.count_distinct("userid")).scalar()
    half = with_log_likelihood(pair_sums(prefs, block_items), n_all, out="similar")
    return mirror(half.select("itemid1", "itemid2", "similar"), ["similar"])


SIMILARITY_MEASURES = {
    "cooccurrence": sim_cooccurrence,
    "cosine": sim_cosine,
    "euclidean": sim_euclidean,
    "logLikelihoodSimilar": sim_log_likelihood,
}


def item_similarity(prefs: DataFrame, method: str, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Similarity table by measure name; an unknown name means co-occurrence, with a warning."""
    measure = SIMILARITY_MEASURES.get(method)
    if measure is None:
        log.warning("unknown similarity method %r; using cooccurrence", method)
        measure = sim_cooccurrence
    return measure(prefs, block_items)


MEASURE_COLUMNS = {
    "cooccurrence": "cooccurrence",
    "cosine": "cosine",
    "euclidean": "euclidean",
    "logLikelihoodSimilar": "log_likelihood",
}


def similarity_by_methods(prefs: DataFrame, methods, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``method, itemid1, itemid2, similar`` for several measure names from one pair aggregation.

    Unknown names give the co-occurrence rows, with a warning.
    """
    measures = similarity_all_measures(prefs, block_items)
    out = None
    for name in methods:
        column = MEASURE_COLUMNS.get(name)
        if column is None:
            log.warning("unknown similarity method %r; using cooccurrence", name)
            column = "cooccurrence"
        rows = measures.where(F.col(column).isNotNull()).select(
            F.lit(name).alias("method"), "itemid1", "itemid2", F.col(column).alias("similar")
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def similarity_all_measures(prefs: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """All four measures side by side for every ordered pair sharing users."""
    n_all = prefs.select(F.count_distinct("userid")).scalar()
    half = with_log_likelihood(pair_sums(prefs, block_items), n_all).select(
        "itemid1",
        "itemid2",
        "n_shared",
        cooccurrence_expr().alias("cooccurrence"),
        cosine_expr().alias("cosine"),
        euclidean_expr().alias("euclidean"),
        "log_likelihood",
    )
    return mirror(half, ["n_shared", "cooccurrence", "cosine", "euclidean", "log_likelihood"])


def cap_items_per_user(prefs: DataFrame, max_items: int) -> DataFrame:
    """Keep each user's ``max_items`` rows with the highest pref, ties by itemid ascending.

    Bounds a heavy user's pair work at ``max_items ** 2``; it changes results,
    so similarity does not apply it unless asked.  A literal limit lets Spark
    cut each group map-side (``WindowGroupLimit``) before the shuffle.
    """
    order = Window.partitionBy("userid").orderBy(F.col("pref").desc(), F.col("itemid").asc())
    return (
        prefs.withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") <= max_items)
        .drop("_rank")
    )


def pair_contribution_profile(prefs: DataFrame) -> DataFrame:
    """Per user: items, ordered pairs contributed ``n * (n - 1)``, and share of all pairs."""
    per_user = prefs.groupBy("userid").agg(F.count("*").alias("n_items"))
    per_user = per_user.withColumn("n_pairs", F.col("n_items") * (F.col("n_items") - 1))
    total = per_user.select(F.sum("n_pairs")).scalar()
    return per_user.withColumn("share", F.try_divide(F.col("n_pairs").cast("double"), total))
