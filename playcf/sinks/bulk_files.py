"""Recommendation documents as bulk-load files of a document index.

For clusters that can't reach the index: Spark writes the files, and any HTTP client
posts them to the index's bulk endpoint.  Each document takes two lines, an
action that names its id and the document itself, so posting a file twice leaves
the same documents.

Spark's text writer commits the files: a failed task or job leaves none visible.
Documents are dealt to files by their id and sorted, so a rerun gives files of the same contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playcf.operators.store import RECORD_COLUMNS, latest_per_key
from playcf.sources.schemas import RECOMMENDATIONS


def write_bulk_files(
    recs: DataFrame, path: str, index: str = "users_recomm", files: int | None = None, most_documents: int = 100_000
) -> None:
    """Write ``recs`` to the new folder ``path``, the latest record of each ``recommid``.

    Documents are dealt to ``files`` parts (by default as many as shuffle
    partitions), which are cut after ``most_documents`` so that each file fits in one
    request.  A record without an id would be added anew by each posting, so it fails
    the job.  An existing folder is an error.
    """
    n = files or int(recs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    named = F.coalesce("recommid", F.raise_error(F.lit("a recommendation has no recommid")).cast("string"))
    latest = latest_per_key(recs.select(*RECORD_COLUMNS).withColumn("recommid", named), ["recommid"])
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), F.col("recommid").alias("_id")).alias("index")))
    lines = F.concat(action, F.lit("\n"), F.to_json(F.struct(*RECORD_COLUMNS)))
    dealt = latest.repartition(n, "recommid").sortWithinPartitions("recommid")
    dealt.select(lines.alias("value")).write.option("maxRecordsPerFile", most_documents).text(path)


def read_bulk_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder of bulk-load files."""
    lines = spark.read.schema(f"{RECOMMENDATIONS.toDDL()}, index struct<_id: string>").json(path)
    return lines.where("index is null").select(*RECORD_COLUMNS)
