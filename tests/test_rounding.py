"""The fast half-even rounding equals Spark's bround, and rounded sums are exact."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playcf.functions.rounding import exact_sum_of_rounded, round_half_even, rounded_units

TIES = [0.03125, 0.00125, 0.00015, 1.00005, 0.96875, 2.5e-5, 0.12345, 0.99995, 12.34565, 0.0]


def _values():
    rng = random.Random(7)
    out = list(TIES)
    out += [rng.random() for _ in range(20000)]
    out += [rng.random() * 100 for _ in range(5000)]
    out += [k / 2 ** rng.randint(1, 20) for k in range(1, 3000)]
    out += [rng.randint(0, 10**6) / 10**rng.randint(4, 7) for _ in range(5000)]
    out += [1 / 32, 3 / 8, -0.03125, -1.23456, 1e9 + 0.00005, float("nan")]
    return out


def test_matches_bround_on_many_values(spark):
    df = spark.createDataFrame([(v,) for v in _values()], "x double")
    for places in (4, 6):
        bad = df.where(
            ~round_half_even("x", places).eqNullSafe(F.bround("x", places))
            & ~(F.isnan("x"))
        ).count()
        assert bad == 0
        units = df.where(~F.isnan("x")).where(
            rounded_units("x", places) != F.round(F.bround("x", places) * 10**places).cast("long")
        ).count()
        assert units == 0


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=0, max_value=50, allow_nan=False), min_size=1, max_size=40))
def test_sum_of_rounded_terms_is_exact(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.agg(exact_sum_of_rounded("x", 4)).first()[0]
    ref = df.agg(F.sum(F.bround("x", 4).cast("decimal(30,4)")).cast("double")).first()[0]
    assert got == ref
