"""Dunning's log-likelihood ratio (G-squared) for 2x2 contingency counts.

A cell's count is ``1 ± det / (row total * column total)`` times what independent
items would give, where ``det = k11 * k22 - k12 * k21``.  So

    G2 = 2 * sum(k * ln(1 ± det / (row * column)))

over the cells that aren't 0, with plus for k11 and k22 and minus for the others.
``det`` is computed in exact integers, so a small G2 stays right among counts of
10^12.  The similarity squashes G2 into [0, 1) as 1 - 1 / (1 + G2).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def determinant(k11, k12, k21, k22) -> Column:
    """k11 * k22 - k12 * k21 of whole counts, rounded once, at the end."""
    a, b, c, d = (_c(k).cast("decimal(19,0)") for k in (k11, k12, k21, k22))
    return (a * d - b * c).cast("double")


def _cell(count: Column, row: Column, column: Column, det: Column) -> Column:
    return F.when(count == 0, F.lit(0.0)).otherwise(count * F.log1p(F.try_divide(det, row * column)))


def counts_valid(k11, k12, k21, k22) -> Column:
    """True when all four counts are known and not negative."""
    a, b, c, d = (_c(k) for k in (k11, k12, k21, k22))
    return (a >= 0) & (b >= 0) & (c >= 0) & (d >= 0)


def with_g_squared(df: DataFrame, k11: str, k12: str, k21: str, k22: str, out: str = "g2") -> DataFrame:
    """``df`` plus column ``out`` = G2 of four count columns; NULL when a count is NULL or negative.

    The determinant and the sum are columns of their own, so each is evaluated
    once per row rather than once per reference.
    """
    a, b, c, d = (F.col(k).cast("double") for k in (k11, k12, k21, k22))
    det = F.col("_det")
    cells = (
        _cell(a, a + b, a + c, det) + _cell(d, c + d, b + d, det)
        + _cell(b, a + b, b + d, -det) + _cell(c, c + d, a + c, -det)
    )
    staged = df.withColumn("_det", determinant(k11, k12, k21, k22)).withColumn("_g2", 2.0 * cells)
    g2 = F.when(counts_valid(k11, k12, k21, k22), F.greatest(F.lit(0.0), "_g2"))
    return staged.withColumn(out, g2).drop(*({"_det", "_g2"} - {out}))


def squash(g2: Column | str) -> Column:
    """1 - 1 / (1 + g2): monotone map of [0, inf) onto [0, 1)."""
    g = _c(g2)
    return F.lit(1.0) - F.lit(1.0) / (F.lit(1.0) + g)
