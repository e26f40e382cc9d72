"""Precision and recall of recommendations against a truth table.

Only users present in both tables count.  Hits are a multiset overlap: an item
counts the smaller of its multiplicities in the two lists.

The metrics never build per-user lists: both tables are counted per
(user, item) in one aggregation, then per user, then globally.  Every step
combines map-side, so a heavy user costs no more than its distinct items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcf.functions.rounding import round_half_even


def _counts_per_user(recs: DataFrame, truth: DataFrame) -> DataFrame:
    tagged = truth.select("userid", "itemid", F.lit(1).alias("_t"), F.lit(0).alias("_r")).unionByName(
        recs.select("userid", "itemid", F.lit(0).alias("_t"), F.lit(1).alias("_r"))
    )
    per_item = tagged.groupBy("userid", "itemid").agg(
        F.sum("_t").cast("long").alias("_t"), F.sum("_r").cast("long").alias("_r")
    )
    return (
        per_item.groupBy("userid")
        .agg(
            F.sum("_t").alias("n_truth"),
            F.sum("_r").alias("n_recs"),
            F.sum(F.least("_t", "_r")).alias("n_hits"),
        )
        .where((F.col("n_truth") > 0) & (F.col("n_recs") > 0))
    )


def precision_recall(recs: DataFrame, truth: DataFrame) -> DataFrame:
    """One row: ``n_truth, n_recs, n_hits, recall, precision`` (micro-averaged, 4 places).

    With no user in both inputs the row is all NULL.
    """
    sums = _counts_per_user(recs, truth).agg(
        F.sum("n_truth").alias("n_truth"),
        F.sum("n_recs").alias("n_recs"),
        F.sum("n_hits").alias("n_hits"),
    )
    return sums.select(
        "n_truth",
        "n_recs",
        "n_hits",
        round_half_even(F.try_divide(F.col("n_hits").cast("double"), F.col("n_truth")), 4).alias("recall"),
        round_half_even(F.try_divide(F.col("n_hits").cast("double"), F.col("n_recs")), 4).alias("precision"),
    )


def user_hits(recs: DataFrame, truth: DataFrame) -> DataFrame:
    """Per user in both inputs: both item lists (sorted, with repeats), their sizes, the overlap.

    The lists are the requested output, one per user; the counts come from the
    same per-(user, item) aggregation as ``precision_recall``.
    """
    counts = _counts_per_user(recs, truth)
    truth_lists = truth.groupBy("userid").agg(F.sort_array(F.collect_list("itemid")).alias("truth_items"))
    rec_lists = recs.groupBy("userid").agg(F.sort_array(F.collect_list("itemid")).alias("rec_items"))
    return (
        counts.join(truth_lists, "userid")
        .join(rec_lists, "userid")
        .select("userid", "truth_items", "n_truth", "rec_items", "n_recs", "n_hits")
    )
