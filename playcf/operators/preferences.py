"""Usage totals, shares and implicit preferences.

A device's preference for a game comes from the game's share of the device's
opens (and, in the alternative formula, of its play time) over a window of
days.  Shares are rounded half-even to 4 places before any product.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playcf.functions.rounding import round_half_even


def user_item_totals(log: DataFrame) -> DataFrame:
    """Total play time and opens per (userid, itemid); NULL ids form their own groups."""
    return log.groupBy("userid", "itemid").agg(
        F.sum("playtime").alias("playtime"), F.sum("opens").alias("opens")
    )


def user_totals(log: DataFrame) -> DataFrame:
    """Total play time and opens per userid, over games of every kind (NULL too)."""
    return log.groupBy("userid").agg(
        F.sum("playtime").alias("playtime_total"), F.sum("opens").alias("opens_total")
    )


def _share(part: str, total: str):
    return round_half_even(F.try_divide(F.col(part), F.col(total)), 4)


def usage_shares(log: DataFrame) -> DataFrame:
    """Each game's share of its device's play time and opens.

    One aggregation by (userid, itemid) combines map-side; the per-device totals
    are a window over those totals, so the log is scanned and shuffled once
    (instead of grouping it twice and joining).  A share is NULL when its part
    or total is NULL or the total is 0.  Rows with a NULL id are dropped after
    the totals, so a device's total still counts rows of unknown games.
    """
    per_user = Window.partitionBy("userid")
    totals = user_item_totals(log.where(F.col("userid").isNotNull()))
    return _with_shares(
        totals.withColumn("playtime_total", F.sum("playtime").over(per_user))
        .withColumn("opens_total", F.sum("opens").over(per_user))
        .where(F.col("itemid").isNotNull())
    )


def _with_shares(totals: DataFrame) -> DataFrame:
    return totals.select(
        "userid",
        "itemid",
        "playtime",
        "opens",
        "playtime_total",
        "opens_total",
        _share("playtime", "playtime_total").alias("playtime_share"),
        _share("opens", "opens_total").alias("open_share"),
    )


def open_share_pref(shares: DataFrame) -> DataFrame:
    """Shares plus ``pref = open_share ** 2`` (NULL where the share is NULL)."""
    return shares.withColumn("pref", F.col("open_share") * F.col("open_share"))


def time_open_share_pref(shares: DataFrame) -> DataFrame:
    """Shares plus ``pref = round_half_even(playtime_share * open_share, 4)``."""
    return shares.withColumn(
        "pref", round_half_even(F.col("playtime_share") * F.col("open_share"), 4)
    )


def _as_prefs(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("pref").isNotNull()).select("userid", "itemid", "pref")


def prefs_open_share(log: DataFrame) -> DataFrame:
    """Implicit preference: the open share squared, not rounded again."""
    return _as_prefs(open_share_pref(usage_shares(log)))


def prefs_time_open_share(log: DataFrame) -> DataFrame:
    """Alternative preference: play-time share times open share, half-even to 4 places."""
    return _as_prefs(time_open_share_pref(usage_shares(log)))


def windowed_open_share_prefs(
    log: DataFrame, first_days: dict, end_days: dict | None = None, shares_of: str | None = None
) -> DataFrame:
    """Open-share preferences of several windows from one pass over ``log``.

    ``first_days`` maps a window name to its first day, or to a condition on its rows; a window runs to the end
    of the log, or to the day before the one ``end_days`` gives for it.  The rows are aggregated once per (userid, itemid)
    with per-window conditional sums, and per-device totals are one window
    function over that aggregate, so the log is scanned and shuffled once
    however many windows are asked for.  The result has ``pref_<name>``
    (NULL where the pair has no preference in that window).  For the window that
    ``shares_of`` names it also keeps what ``window_shares`` needs.
    ``log`` must already be limited to rows that can fall in some window
    and to the play-time bounds.
    """
    per_user = Window.partitionBy("userid")
    aggs = []
    for name, first in first_days.items():
        inside = first if isinstance(first, Column) else F.col("day") >= F.lit(first).cast("date")
        if end_days and name in end_days:
            inside &= F.col("day") < F.lit(end_days[name]).cast("date")
        aggs += [
            F.sum(F.when(inside, F.col("opens"))).alias(f"_o_{name}"),
            F.count(F.when(inside, F.lit(1))).alias(f"_n_{name}"),
        ]
        if name == shares_of:
            aggs.append(F.sum(F.when(inside, F.col("playtime"))).alias("playtime"))
    totals = log.where(F.col("userid").isNotNull()).groupBy("userid", "itemid").agg(*aggs)
    for name in first_days:
        totals = totals.withColumn(f"_t_{name}", F.sum(f"_o_{name}").over(per_user))
    kept = []
    if shares_of:
        totals = totals.withColumn("playtime_total", F.sum("playtime").over(per_user))
        used = {"used": F.col(f"_n_{shares_of}") > 0, "opens": F.col(f"_o_{shares_of}"), "opens_total": F.col(f"_t_{shares_of}")}
        kept = ["playtime", "playtime_total", *(c.alias(k) for k, c in used.items())]
    out = totals.where(F.col("itemid").isNotNull())
    prefs = []
    for name in first_days:
        share = _share(f"_o_{name}", f"_t_{name}")
        prefs.append(F.when(F.col(f"_n_{name}") > 0, share * share).alias(f"pref_{name}"))
    return out.select("userid", "itemid", *prefs, *kept)


def window_shares(windowed: DataFrame) -> DataFrame:
    """The usage shares of the window kept by ``windowed_open_share_prefs``, as ``usage_shares`` gives them."""
    return _with_shares(windowed.where("used"))


def prefs_by_first_day(log: DataFrame, first_days: Iterable[dt.date]) -> DataFrame:
    """Open-share preferences of many windows, each from a ``first_day`` to the end of the log.

    The log is aggregated once, to opens per device, game and day.  Summed from the
    last day back, the sum at a day of usage is the total of every window that
    starts on it, or after the day of usage before it.  ``log`` must already be limited to the
    play-time bounds.
    """
    daily = log.where("userid is not null and day is not null").groupBy("userid", "itemid", "day").agg(F.sum("opens").alias("opens"))
    back = Window.partitionBy("userid", "itemid").orderBy(F.col("day").desc())
    firsts = F.array(*(F.lit(d).cast("date") for d in sorted(set(first_days))))
    totals = daily.select(
        "userid", "itemid", "day", F.lead("day").over(back).alias("before"),
        F.sum("opens").over(back.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("opens"),
    )
    served = F.filter(firsts, lambda first: (first <= F.col("day")) & (F.col("before").isNull() | (first > F.col("before"))))
    windows = totals.select("userid", "itemid", "opens", F.explode(served).alias("first_day"))
    windows = windows.withColumn("opens_total", F.sum("opens").over(Window.partitionBy("userid", "first_day")))
    share = _share("opens", "opens_total")
    scored = windows.where("itemid is not null").select("userid", "itemid", (share * share).alias("pref"), "first_day")
    return scored.where("pref is not null")


def window_prefs(windowed: DataFrame, name: str) -> DataFrame:
    """The preferences of window ``name`` out of ``windowed_open_share_prefs``."""
    col = F.col(f"pref_{name}")
    return windowed.where(col.isNotNull()).select("userid", "itemid", col.alias("pref"))
