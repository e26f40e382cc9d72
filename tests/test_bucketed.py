"""The bucketed shares table: same rows, and joined by user without a shuffle of its own."""

import os
import uuid

from pyspark.sql import functions as F

from playcf.plans.daily import DailyConfig, load_usage, run_daily
from playcf.sinks.writers import read_replaced


def test_shares_are_joined_by_user_without_a_shuffle(spark, data_dir, work_dir, capsys):
    name = f"shares_{uuid.uuid4().hex}"
    usage = load_usage(spark, os.path.join(data_dir, "sf0.001"))
    for as_of in ("2018-12-31", "2019-01-01"):
        run_daily(usage, DailyConfig(as_of=as_of), work_dir, report=False, shares_name=name, shares_buckets=4)
    shares, plain = spark.table(name), read_replaced(spark, f"{work_dir}/user_game_level")
    assert shares.count() == plain.count() > 0 and shares.exceptAll(plain).isEmpty()

    def shuffles(table):
        other = usage.select("userid", F.col("day").alias("played"))
        capsys.readouterr()
        table.join(other.hint("merge"), "userid").explain()
        return capsys.readouterr().out.count("Exchange hashpartitioning(userid")

    assert (shuffles(shares), shuffles(plain)) == (1, 2)
