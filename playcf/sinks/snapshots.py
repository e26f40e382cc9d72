"""Versioned Parquet tables: every write is a new snapshot folder.

Plain Parquet has no ``MERGE`` or ``DELETE``, and Spark refuses to overwrite a
path it is reading.  A table that is rewritten from its own contents (a merge,
an expiry) therefore writes the next version beside the current one:

    <root>/v000001/  <root>/v000002/  ...

A version counts once Spark's job commit has written its ``_SUCCESS`` marker,
so a job that dies mid-write leaves the previous version current; the next write
takes a number above the unfinished folder.  Versions
are never deleted here; retention is the table owner's decision.

Folder listing goes through Hadoop's ``FileSystem`` API, so the same code
works on HDFS, object stores and local disks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_PREFIX = "v"
_WIDTH = 6


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small text file, e.g. a progress marker."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def rename(spark: SparkSession, path: str, to: str) -> bool:
    """Moves a file to a path where none is; false if that fails."""
    fs, hpath = _fs(spark, path)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(to)
    fs.mkdirs(target.getParent())
    return bool(fs.rename(hpath, target))


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


class SnapshotTable:
    """A Parquet table whose every write is a new complete version."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _folders(self) -> list[int]:
        """Numbers of all version folders, unfinished ones included."""
        names = list_names(self.spark, self.root)
        return sorted(int(n[1:]) for n in names if n.startswith(_PREFIX) and n[1:].isdigit())

    def versions(self) -> list[int]:
        return [v for v in self._folders() if path_exists(self.spark, f"{self._path(v)}/_SUCCESS")]

    def _path(self, version: int) -> str:
        return f"{self.root}/{_PREFIX}{version:0{_WIDTH}d}"

    def current_path(self) -> str | None:
        v = self.versions()
        return self._path(v[-1]) if v else None

    def read(self, version: int | None = None) -> DataFrame | None:
        """The current (or a given) version, or ``None`` if the table is empty."""
        path = self._path(version) if version is not None else self.current_path()
        if path is None:
            return None
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(path)

    def read_or_empty(self) -> DataFrame:
        df = self.read()
        if df is None:
            if self.schema is None:
                raise ValueError(f"table {self.root} has no version and no schema")
            df = self.spark.createDataFrame([], self.schema)
        return df

    def commit(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as the next (or the given) version and return it, read back.

        An explicit ``version`` lets a replayed step overwrite its own
        unfinished attempt.  Reading back cuts the lineage: later steps start
        from the written files.
        """
        nxt = version if version is not None else max(self._folders(), default=0) + 1
        path = self._path(nxt)
        df.write.mode("overwrite" if version is not None else "errorifexists").parquet(path)
        return self.read(nxt)
