"""A latent-factor model of users and games, learned by Spark's alternating least squares."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playcf.session import stage_table


def number_ids(table: DataFrame, column: str, name: str) -> DataFrame:
    """A distinct integer ``name`` for each value of ``column``, given out in parallel.

    Values are dealt to buckets by hash; bucket b of n gives out b, b + n, b + 2n, ...
    """
    n = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64(column), F.lit(n))
    values = table.select(column).distinct().withColumn("_bucket", bucket)
    turn = F.row_number().over(Window.partitionBy("_bucket").orderBy(column)) - 1
    return values.select(column, (turn * n + F.col("_bucket")).cast("int").alias(name))


def fit_factors(prefs: DataFrame, size: int = 10, rounds: int = 10, penalty: float = 0.01) -> ALSModel:
    """The model of ``user``, ``item`` (integers) and ``pref``; a pair counts as liked with weight 1 + pref, any other as not."""
    als = ALS(
        rank=size, maxIter=rounds, regParam=penalty, alpha=1.0, implicitPrefs=True, seed=1,
        userCol="user", itemCol="item", ratingCol="pref",
    )
    return als.fit(prefs)


def best_unseen(model: ALSModel, users: DataFrame, prefs: DataFrame, n: int) -> DataFrame:
    """For each of ``users`` its ``n`` games of highest ``liking`` among those without a preference.

    A user with s games needs its best n + s at most.  Users are taken in groups
    whose s is alike, so few of them ask for long lists.
    """
    seen = prefs.join(users.select("user").distinct(), "user", "left_semi").groupBy("user").agg(F.count("*").alias("s"))
    seen = seen.withColumn("most", F.pow(F.lit(2), F.ceil(F.log2(F.col("s") + F.lit(n)))).cast("int"))
    seen = stage_table(seen, "seen_counts")
    found = None
    for (most,) in seen.select("most").distinct().orderBy("most").collect():
        lists = model.recommendForUserSubset(seen.where(F.col("most") == most), most)
        found = lists if found is None else found.unionByName(lists)
    if found is None:
        return prefs.select("user", "item", F.lit(0.0).cast("float").alias("liking")).where("false")
    games = found.select("user", F.explode("recommendations").alias("r")).select("user", F.col("r.item").alias("item"), F.col("r.rating").alias("liking"))
    order = Window.partitionBy("user").orderBy(F.col("liking").desc(), "item")
    unseen = games.join(prefs.select("user", "item"), ["user", "item"], "left_anti")
    return unseen.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= n).drop("_rank")
