"""Row filters on the working usage log.

Both filters compare bare columns against literals, so Catalyst pushes them
into the Parquet scan (``PushedFilters``) and, for a ``day`` partition column,
prunes whole partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcf.functions.dates import day_cutoff

PLAYTIME_LOW = 60
PLAYTIME_HIGH = 3600


def filter_lookback(log: DataFrame, as_of, days: int, day: str = "day") -> DataFrame:
    """Rows with ``day >= as_of - days``.  There is no upper bound; NULL days drop."""
    return log.where(F.col(day) >= day_cutoff(as_of, days))


def filter_since(log: DataFrame, first_day, day: str = "day") -> DataFrame:
    """Rows on or after ``first_day``, with no upper bound."""
    return log.where(F.col(day) >= F.lit(first_day).cast("date"))


def filter_days(log: DataFrame, first_day, end_day, day: str = "day") -> DataFrame:
    """Rows with ``first_day <= day < end_day``."""
    d = F.col(day)
    return log.where((d >= F.lit(first_day).cast("date")) & (d < F.lit(end_day).cast("date")))


def filter_playtime(
    log: DataFrame, low: int = PLAYTIME_LOW, high: int = PLAYTIME_HIGH, playtime: str = "playtime"
) -> DataFrame:
    """Raw rows with ``low < playtime < high``, both bounds excluded; NULL drops.

    Applied before any sum, so totals cover only surviving rows.
    """
    p = F.col(playtime)
    return log.where((p > low) & (p < high))
