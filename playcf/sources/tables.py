"""Readers for the tables of a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playcf.session import table_path
from playcf.sources.schemas import TABLES


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``source_dir``, with its declared schema if it has one."""
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(source_dir, name))


def read_play_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw usage log with its declared schema."""
    return read_table(spark, source_dir, "play_log")
