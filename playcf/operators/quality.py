"""Data-quality checks on the usage log and the stored similarity table.

Each report is a handful of conditional counts computed in one pass and
unpivoted with ``stack``; checks that compare rows with each other (repeats,
conflicting values, missing reverse links) are grouped aggregates, combined
map-side, attached as scalar subqueries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcf.functions.dates import compact_day, ingest_deadline
from playcf.functions.llr import squash, with_g_squared
from playcf.operators.filters import PLAYTIME_HIGH, PLAYTIME_LOW

USAGE_RULES = (
    "null_user",
    "null_item",
    "bad_day",
    "null_playtime",
    "null_opens",
    "zero_opens",
    "below_range",
    "above_range",
    "repeat",
    "late",
)

LINK_ISSUES = (
    "self_pair",
    "null_similar",
    "repeated_row",
    "conflicting_pair",
    "one_way",
    "above_one",
)


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def _unpivot(one_row: DataFrame, names, name_col: str, value_col: str) -> DataFrame:
    args = ", ".join(f"'{n}', `{n}`" for n in names)
    return one_row.selectExpr(f"stack({len(names)}, {args}) AS ({name_col}, {value_col})")


def repeated_rows(df: DataFrame) -> F.Column:
    """Scalar: rows beyond the first of each group of identical rows."""
    grouped = df.groupBy(*df.columns).agg(F.count("*").alias("_k"))
    return grouped.select(F.coalesce(F.sum(F.col("_k") - 1), F.lit(0)).cast("long")).scalar()


def usage_log_quality(raw: DataFrame) -> DataFrame:
    """One row per rule over a raw ``play_log``: rows meeting it and their share of all rows.

    Identical rows meet the same rules, so the log is first grouped into
    distinct rows with their multiplicity ``k`` (a grouped aggregate that
    combines map-side); every rule is then a ``k``-weighted conditional sum and
    repeats are ``sum(k - 1)``.  One scan and one shuffle cover all ten rules.
    """
    grouped = raw.groupBy(*raw.columns).agg(F.count("*").alias("_k"))
    k = F.col("_k")

    def weighted(cond):
        return F.coalesce(F.sum(F.when(cond, k).otherwise(0)), F.lit(0)).cast("long")

    day = compact_day("ymd")
    p = F.col("playtime_sum")
    counts = grouped.agg(
        F.coalesce(F.sum(k), F.lit(0)).alias("_total"),
        weighted(F.col("onlyid").isNull()).alias("null_user"),
        weighted(F.col("packagename").isNull()).alias("null_item"),
        weighted(day.isNull()).alias("bad_day"),
        weighted(p.isNull()).alias("null_playtime"),
        weighted(F.col("open_number").isNull()).alias("null_opens"),
        weighted(F.col("open_number") == 0).alias("zero_opens"),
        weighted(p <= PLAYTIME_LOW).alias("below_range"),
        weighted(p >= PLAYTIME_HIGH).alias("above_range"),
        F.coalesce(F.sum(k - 1), F.lit(0)).cast("long").alias("repeat"),
        weighted(day.isNotNull() & (F.col("ingest_ts") >= ingest_deadline(day))).alias("late"),
    )
    args = ", ".join(f"'{n}', `{n}`" for n in USAGE_RULES)
    rules = counts.selectExpr("_total", f"stack({len(USAGE_RULES)}, {args}) AS (rule, n_rows)")
    return rules.select(
        "rule", "n_rows", F.try_divide(F.col("n_rows").cast("double"), F.col("_total")).alias("share")
    )


def dedupe_usage_log(raw: DataFrame) -> DataFrame:
    """One row per distinct record (NULL equal to NULL), earliest ``ingest_ts``, copies merged."""
    keys = ["onlyid", "packagename", "playtime_sum", "open_number", "ymd"]
    return raw.groupBy(*keys).agg(
        F.min("ingest_ts").alias("ingest_ts"), F.count("*").alias("n_copies")
    )


def _ascii_lower(col: F.Column) -> F.Column:
    return F.translate(col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def normalise_device_id(col: F.Column) -> F.Column:
    """Trim white space at both ends and lower-case ASCII letters."""
    return _ascii_lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def device_id_variants(raw: DataFrame) -> DataFrame:
    """Devices logged under several spellings of one id.

    Spellings are counted per (device, spelling) first, so a busy device costs
    one row per spelling, not one per log row.
    """
    per_spelling = (
        raw.where(F.col("onlyid").isNotNull())
        .groupBy("onlyid")
        .agg(F.count("*").alias("_n"))
        .withColumn("device", normalise_device_id(F.col("onlyid")))
    )
    return (
        per_spelling.groupBy("device")
        .agg(
            F.sort_array(F.collect_list("onlyid")).alias("spellings"),
            F.sum("_n").alias("n_rows"),
        )
        .where(F.size("spellings") >= 2)
    )


def approx_item_reach(raw: DataFrame, lg_buckets: int = 12) -> DataFrame:
    """Approximate distinct devices per game, over all rows and days.

    A sketch lists its first few hundred devices one by one, so small games are
    all but exact; beyond that it keeps ``2 ** lg_buckets`` buckets, for a
    standard error below 2%.  Sketches skip empty text, hence the prefix.
    """
    sketch = F.hll_sketch_agg(F.concat(F.lit("id:"), "onlyid"), lg_buckets)
    return (
        raw.where(F.col("packagename").isNotNull())
        .groupBy(F.col("packagename").alias("itemid"))
        .agg(F.hll_sketch_estimate(sketch).cast("long").alias("n_devices"))
    )


def item_links_audit(links: DataFrame) -> DataFrame:
    """One row per issue of a stored similarity table, with 0 where none."""
    row_checks = links.agg(
        _count_if(F.col("itemid1") == F.col("itemid2")).alias("self_pair"),
        _count_if(F.col("similar").isNull()).alias("null_similar"),
        _count_if(F.col("similar") > 1).alias("above_one"),
    )
    values = links.where(F.col("similar").isNotNull()).groupBy("itemid1", "itemid2").agg(
        F.count_distinct("similar").alias("_v")
    )
    conflicting = values.select(_count_if(F.col("_v") >= 2)).scalar()
    pairs = links.where(F.col("itemid1") != F.col("itemid2")).select("itemid1", "itemid2").distinct()
    reverse = pairs.select(F.col("itemid2").alias("itemid1"), F.col("itemid1").alias("itemid2"))
    one_way = pairs.join(reverse, ["itemid1", "itemid2"], "left_anti").select(F.count("*")).scalar()
    report = row_checks.select(
        "self_pair",
        "null_similar",
        repeated_rows(links).alias("repeated_row"),
        F.coalesce(conflicting, F.lit(0)).alias("conflicting_pair"),
        one_way.alias("one_way"),
        "above_one",
    )
    return _unpivot(report, LINK_ISSUES, "issue", "n").select(
        "issue", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def llr_score(counts: DataFrame, k11="k11", k12="k12", k21="k21", k22="k22") -> DataFrame:
    """Add ``g2`` and ``similar = 1 - 1 / (1 + g2)`` to each row of 2x2 counts."""
    return with_g_squared(counts, k11, k12, k21, k22).withColumn("similar", squash(F.col("g2")))
