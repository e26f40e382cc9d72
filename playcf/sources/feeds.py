"""Preference feed and stored item links: one clean row per key.

Both reductions are plain grouped aggregates, so Spark combines map-side and a
key that holds many revisions never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_preferences(feed: DataFrame) -> DataFrame:
    """Latest preference per (userid, itemid) of a revision-bearing feed.

    Rows with a NULL id or pref are ignored.  The latest ``updated_at`` wins;
    among rows at the same instant the largest pref.  A pref of 0 stays.
    """
    latest = F.max(F.struct(F.col("updated_at"), F.col("pref"))).alias("latest")
    return (
        feed.where(F.col("userid").isNotNull() & F.col("itemid").isNotNull() & F.col("pref").isNotNull())
        .groupBy("userid", "itemid")
        .agg(latest)
        .select("userid", "itemid", F.col("latest.pref").alias("pref"))
    )


def clean_links(links: DataFrame) -> DataFrame:
    """Stored similarities fit to rank: one row per ordered pair of distinct items.

    Drops NULL ``similar`` and self pairs; a pair stored with several values
    keeps its largest.  One-way pairs and unknown items are kept as they are.
    """
    return (
        links.where(F.col("similar").isNotNull() & (F.col("itemid1") != F.col("itemid2")))
        .groupBy("itemid1", "itemid2")
        .agg(F.max("similar").alias("similar"))
    )
