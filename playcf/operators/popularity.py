"""Games by popularity: a ranking, a baseline recommender, and a filler for short lists.

No step pairs users with the catalogue.  A list is filled from places in the
ranking, which follow from the places that the user's own games take up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def popularity_ranks(prefs: DataFrame) -> DataFrame:
    """``itemid`` and its ``place`` from 1: most users first, ties by id.

    Only the distinct user counts are ordered in one task; games of equal count
    are ordered among themselves.
    """
    games = prefs.groupBy("itemid").agg(F.count("*").alias("n_users"))
    before = Window.orderBy(F.col("n_users").desc()).rowsBetween(Window.unboundedPreceding, -1)
    levels = games.groupBy("n_users").agg(F.count("*").alias("n")).select(
        "n_users", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")
    )
    ranked = games.withColumn("place", F.row_number().over(Window.partitionBy("n_users").orderBy("itemid")))
    return ranked.join(levels, "n_users").select("itemid", (F.col("place") + F.col("before")).alias("place"))


def recommend_popular(recs: DataFrame, ranks: DataFrame) -> DataFrame:
    """As many of the most popular games for each user as ``recs`` has rows for it."""
    wanted = recs.groupBy("userid").agg(F.count("*").alias("n"))
    places = wanted.select("userid", F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("place"))
    return places.join(ranks, "place").select("userid", "itemid")


def fill_with_popular(recs: DataFrame, known: DataFrame, ranks: DataFrame, n: int) -> DataFrame:
    """Popular games for the users in ``known`` whose ``recs`` are fewer than ``n``, with their ``rank``.

    Games in ``recs`` or ``known`` aren't used.  Of a user's own games in order of
    place, the i-th at place p has p - i free places before it, so the j-th free
    place is j plus the number of own games with fewer than j free places before.
    """
    own = known.select("userid", "itemid", F.lit(0).alias("listed")).unionByName(
        recs.select("userid", "itemid", F.lit(1).alias("listed"))
    )
    own = own.groupBy("userid", "itemid").agg(F.max("listed").alias("listed")).join(ranks, "itemid", "left")
    in_order = Window.partitionBy("userid").orderBy(F.col("place").asc_nulls_last())
    own = own.withColumn("free_before", F.col("place") - F.row_number().over(in_order))
    free = [F.count(F.when(F.col("free_before") < j, 1)) + F.lit(j) for j in range(1, n + 1)]
    users = own.groupBy("userid").agg(F.sum("listed").cast("int").alias("n_listed"), F.array(*free).alias("free"))
    places = users.select(
        "userid", "n_listed", F.posexplode(F.slice("free", F.lit(1), F.greatest(F.lit(n) - F.col("n_listed"), F.lit(0)))).alias("j", "place")
    )
    return places.join(ranks, "place").select("userid", "itemid", (F.col("n_listed") + F.col("j") + 1).alias("rank"))
