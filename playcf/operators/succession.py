"""What users pick up next: games in the order in which they are first played."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def next_items(plays: DataFrame) -> DataFrame:
    """Per item and next item, the users who went from one to the other, and their share.

    A user starts an item on the day of its first play.  Next after it are the items
    that the user starts on the following day with any start; items started on one
    day aren't next to each other.  ``share`` is over all users who started anything
    after ``itemid1``.  ``plays`` has ``userid``, ``itemid`` and ``day``, none null.

    Only starts of neighbouring days meet, so a user with many items costs far less
    than all pairs of them.
    """
    starts = plays.groupBy("userid", "itemid").agg(F.min("day").alias("day"))
    following = F.lead("day").over(Window.partitionBy("userid").orderBy("day"))
    days = starts.select("userid", "day").distinct().withColumn("next_day", following).where("next_day is not null")
    left = starts.join(days, ["userid", "day"]).select("userid", "next_day", F.col("itemid").alias("itemid1"))
    right = starts.select("userid", F.col("day").alias("next_day"), F.col("itemid").alias("itemid2"))
    pairs = left.join(right, ["userid", "next_day"]).groupBy("itemid1", "itemid2").agg(F.count("*").alias("n_users"))
    went_on = left.groupBy("itemid1").agg(F.count("*").alias("n_all"))
    return pairs.join(went_on, "itemid1").select("itemid1", "itemid2", "n_users", (F.col("n_users") / F.col("n_all")).alias("share"))
