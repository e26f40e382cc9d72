"""Shared pieces of the streaming jobs.

All jobs write through ``foreachBatch`` into folders named by the micro-batch
id, overwriting that folder.  Spark logs a batch's offsets before running it
and replays the same batch id with the same data after a restart, so a
replayed batch overwrites its own output instead of adding to it: the sinks
are exactly-once with nothing but files and the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playcf.session import table_path
from playcf.sinks.snapshots import is_directory, list_names


def read_stream(
    spark: SparkSession,
    source_dir: str,
    name: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream table ``name`` of ``source_dir`` with its declared schema.

    A table stored as a folder of files is streamed file by file as files
    arrive; a table stored as a single file is picked out of its folder with a
    file-name filter.
    """
    path = table_path(source_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir.rstrip("/"))


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={int(batch_id):09d}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing a previous attempt."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All batch folders under ``root`` (empty with ``schema`` if there are none)."""
    if not [n for n in list_names(spark, root) if n.startswith("batch=")]:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root).select(*schema.fieldNames())


def run_available(query_builder, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop (resumes from ``checkpoint``)."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
