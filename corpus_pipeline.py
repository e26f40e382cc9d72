"""From raw documents to a mixed, sharded training corpus.

Stages run in order.  Each takes the documents that the one before kept, and its
result is written before the next begins.  A stopped run that is called again with
the same ``work_dir`` skips the stages it had finished.  All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playcf.llm import decontamination, language, mixing, near_duplicates, shards
from playcf.session import job_dir, table_path
from playcf.sinks.snapshots import SnapshotTable

N_SHARDS = 8


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose language isn't recognised."""
    return language.drop_unknown_language(docs, language.train(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts out passages of test items; drops documents that consist mostly of them."""
    return decontamination.remove_contamination(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Samples documents so that sources, languages and topics get their target shares."""
    return mixing.sample_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the shard that each document is written to."""
    return shards.shard_documents(docs, shards.even_tree(N_SHARDS))


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("mixing", mix_to_targets),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """All stages over the ``documents`` of a folder of tables; without ``work_dir``, in a fresh folder."""
    work = work_dir or job_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (name, stage) in enumerate(STAGES, 1):
        table = SnapshotTable(spark, f"{work}/{number}_{name.replace(' ', '_')}")
        finished = table.read()
        docs = finished if finished is not None else table.commit(stage(spark, docs, sf_dir))
    return docs
