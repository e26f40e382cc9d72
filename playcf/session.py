"""Where jobs keep the tables they write.

Jobs that persist intermediate or final tables (shares tables, recommendation
stores, per-day progress) put them under the shared folder the cluster names in
``spark.checkpoint.dir``.  That folder is visible to every executor, so a job
that loses executors, or is stopped and restarted, finds its own work again.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session.

    A session on one machine (a ``local`` master) may leave it unset: its tables
    then go to the warehouse folder.  On a cluster that folder can be local to the
    driver's machine, so an unset ``spark.checkpoint.dir`` is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and re.match(r"local(\[|$)", spark.sparkContext.master):
        configured = spark.conf.get("spark.sql.warehouse.dir")
    if not configured:
        raise ValueError("spark.checkpoint.dir is not set; point it at a folder that all executors share")
    return configured.rstrip("/")


def job_dir(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A folder for one run of ``job`` under the shared folder.

    ``run`` names the run so that a restarted job finds its earlier progress;
    without it every call gets a fresh folder.
    """
    return f"{shared_dir(spark)}/playcf/{job}/{run or uuid.uuid4().hex}"


def table_path(source_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a folder of tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared folder and return it read back.

    Used for small intermediate tables that several steps read (a neighbour
    table, say): it is computed once, its size becomes known, and lineage
    restarts from the written files, so a lost executor does not trigger a
    recomputation of everything upstream.
    """
    spark = df.sparkSession
    path = f"{job_dir(spark, 'staged')}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
