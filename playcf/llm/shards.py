"""Sharding by a weighted hash tree of regions, racks and shards.

Every shard draws a number from the document's key and its own, scaled by its
weight; a rack's draw is the smallest of its shards' draws, and a region's the
smallest of its racks'.  A document descends the tree to the child with the
smallest draw at each level, so each child's chance is its share of the weight.
When a shard is added or its weight changes, only its own draw changes: rows move
only into or out of that shard, whatever rack and region it stands in.  The descent
is one expression of built-in functions: no shuffle, no Python.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playcf.session import stage_table, table_path


class Shard(NamedTuple):
    """A leaf of the tree; ``weight`` is its share of the rows relative to the others."""

    region: str
    rack: str
    shard: int
    weight: float = 1.0


def even_tree(n_shards: int, shards_a_rack: int = 2, racks_a_region: int = 2) -> list[Shard]:
    """Shards 0 to n - 1 of equal weight, filled into racks and regions in order."""
    racks = [k // shards_a_rack for k in range(n_shards)]
    return [Shard(f"region{r // racks_a_region}", f"rack{r}", k) for k, r in enumerate(racks)]


def place(key: Column, tree: Sequence[Shard]) -> Column:
    """The shard of each key; null is a key like any other.  Weights of 0 take no rows."""
    if any(s.weight < 0 for s in tree):
        raise ValueError("a shard has a negative weight")
    leaves = [{**s._asdict(), "weight": float(s.weight)} for s in tree if s.weight]
    if not leaves:
        raise ValueError("no shard has a weight above 0")
    uniform = lambda s: (F.shiftrightunsigned(F.xxhash64(key, s["shard"]), 11) + F.lit(0.5)) / F.lit(2.0**53)
    draws = F.transform(
        F.from_json(F.lit(json.dumps(leaves)), "array<struct<region: string, rack: string, shard: int, weight: double>>"),
        lambda s: F.struct((-F.ln(uniform(s)) / s["weight"]).alias("draw"), s["region"].alias("region"), s["rack"].alias("rack"), s["shard"].alias("shard")),
    )
    # The smallest draw of all is that of its region, of its rack there, and of its shard there.
    return F.array_min(draws)["shard"]


def number_rows(df: DataFrame, group: str, key: Sequence[str], name: str) -> DataFrame:
    """Numbers the rows of each group from 0 without gaps, in parallel within a group.

    Rows are dealt to hash buckets by ``key``; a bucket's numbers begin where the
    counts of the earlier buckets end, so no task sorts a whole group.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = df.withColumn("_bucket", F.pmod(F.xxhash64(*key), F.lit(n)))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        df.groupBy(group, "_bucket").agg(F.count("*").alias("_n"))
        .select(group, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy(group, "_bucket").orderBy(*key)
    return (
        df.withColumn("_rank", F.row_number().over(within))
        .join(starts, [group, "_bucket"])
        .withColumn(name, F.col("_start") + F.col("_rank") - 1)
        .drop("_bucket", "_start", "_rank")
    )


def shard_documents(docs: DataFrame, tree: Sequence[Shard], key: str = "doc_id") -> DataFrame:
    """The documents with their ``shard``, in place of any column of that name."""
    return docs.withColumn("shard", place(F.col(key), tree))


def document_shards(spark: SparkSession, source_dir: str, n_shards: int = 8) -> DataFrame:
    """Where each document goes: one row per document with its shard and its place there.

    A null text has size 1 and the checksum of the empty text.  Equal ids share a
    shard.  ``grown_shard`` is the shard once one more is added.
    """
    text = F.coalesce("text", F.lit(""))
    placed = stage_table(
        spark.read.parquet(table_path(source_dir, "documents")).select(
            "doc_id",
            (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.lit("key").alias("law"),
            place(F.col("doc_id"), even_tree(n_shards)).alias("shard"),
            place(F.col("doc_id"), even_tree(n_shards + 1)).alias("grown_shard"),
        ),
        "placed",
    )
    numbered = number_rows(placed, "shard", ["doc_id", "text_crc32", "size"], "slot")
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
