"""Sinks for preferences and recommendations.

* ``replace_parquet`` / ``save_usage_shares`` -- replace a Parquet table
* ``name_in_catalogue``    -- show a replaced table under a catalogue name
* ``save_bucketed``        -- the same in buckets by a key, to be joined by it without a shuffle
* ``append_text_table``    -- tab-delimited text table of user, game and score
* ``KeyedStore`` / ``upsert_recommendations`` / ``expire_recommendations``
                           -- recommendation store keyed by record id or pair
* ``write_elasticsearch``  -- the same documents to an Elasticsearch index

Errors are never swallowed: a failed write fails the job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playcf.operators.store import RECORD_COLUMNS, expire, expired, upsert
from playcf.sinks.partitioned import PartitionedTable
from playcf.sinks.snapshots import SnapshotTable
from playcf.sources.schemas import RECOMMENDATIONS

TEXT_TABLE = T.StructType(
    [
        T.StructField("userid", T.StringType()),
        T.StructField("itemid", T.StringType()),
        T.StructField("pref", T.FloatType()),
    ]
)


def replace_parquet(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return it, read back.

    The table is snapshot-versioned (see ``SnapshotTable``): the new contents
    become the current version and nothing already written is deleted, so a
    reader of the previous version is never left with missing files.
    """
    return SnapshotTable(df.sparkSession, path).commit(df)


def read_replaced(spark: SparkSession, path: str) -> DataFrame:
    """The current contents of a table written by ``replace_parquet``."""
    return SnapshotTable(spark, path).read()


def save_usage_shares(shares: DataFrame, path: str) -> DataFrame:
    """Replace the usage shares table (all share columns, plus pref when present)."""
    return replace_parquet(shares, path)


def name_in_catalogue(table: DataFrame, path: str, name: str) -> None:
    """Make catalogue table ``name`` show the current contents of a table written by ``replace_parquet``.

    An existing table of that name is pointed at the new files; its old ones stay.
    """
    spark = table.sparkSession
    current = SnapshotTable(spark, path).current_path()
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{current}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, current, "parquet")


def save_bucketed(table: DataFrame, path: str, name: str, key: str, buckets: int) -> DataFrame:
    """Save ``table`` in ``buckets`` by ``key``, sorted by it, and make catalogue view ``name`` show it.

    Jobs that join or group the view by ``key`` need no shuffle of it, if there are at least as
    many buckets as shuffle partitions.  Each call writes a new table under
    ``path``, so readers of the one before keep their files.
    """
    spark = table.sparkSession
    version = f"{name}_{uuid.uuid4().hex}"
    rows = table.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
    rows.format("parquet").option("path", f"{path}/{version}").saveAsTable(version)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {version}")
    return spark.table(name)


def upsert_recommendations(recs: DataFrame, store_root: str, keys=("recommid",)) -> DataFrame:
    """Write recommendations into the keyed store at ``store_root``; returns the new snapshot."""
    return KeyedStore(recs.sparkSession, store_root, keys).write(recs)


def expire_recommendations(store_root: str, spark: SparkSession, as_of, days: int = 30) -> DataFrame:
    """Drop records older than ``days`` before ``as_of`` from the store at ``store_root``."""
    return KeyedStore(spark, store_root).expire(as_of, days)


#: Ids keep their spaces, and empty text (written as "") stays apart from NULL, written as \\N.
TEXT_FORMAT = {
    "sep": "\t", "lineSep": "\n", "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def append_text_table(df: DataFrame, path: str) -> DataFrame:
    """Append ``userid, itemid, pref`` (as 32-bit float) to a tab-delimited text table.

    The columns are chosen by name; the table is created on first write and
    only ever appended to.  Returns the whole table, read back.
    """
    spark = df.sparkSession
    rows = df.select(
        F.col("userid").cast("string"), F.col("itemid").cast("string"), F.col("pref").cast("float")
    )
    rows.write.mode("append").options(**TEXT_FORMAT).csv(path)
    return read_text_table(spark, path)


def read_text_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TEXT_TABLE).options(**TEXT_FORMAT).csv(path)


class KeyedStore:
    """A recommendation store keyed by ``keys``, in partitions by the hash of the first one.

    ``write(batch)`` replaces every stored record whose key has a new record
    with the batch's winner for that key (largest timestamp, then pref) and
    keeps everything else; writing the same batch twice leaves the same
    contents.  Only partitions with keys of the batch are rewritten, so with
    ``userid`` first, a batch for one user costs one partition.  Readers never
    see a half-merged table.
    """

    def __init__(self, spark: SparkSession, root: str, keys=("recommid",), partitions: int | None = None):
        self.keys = tuple(keys)
        self.table = PartitionedTable(spark, root, RECOMMENDATIONS, self.keys[0], partitions)

    def read(self) -> DataFrame:
        return self.table.read()

    def seed(self, records: DataFrame) -> DataFrame:
        """Start an empty store from existing records (no-op if it has a version)."""
        return self.read() if self.table.versions() else self.replace(records)

    def write(self, batch: DataFrame, as_of=None, days: int | None = None, note: dict | None = None) -> DataFrame:
        """Merge ``batch``, and drop records older than ``days`` days before ``as_of`` if given, as one version.

        ``batch`` is read twice, so a costly one should be written first.  ``note`` is
        saved in the same step (see ``PartitionedTable.note``).
        """
        batch = batch.select(*RECORD_COLUMNS)
        if days is None:
            return self.table.update(self.table.parts_of(batch), lambda stored: upsert(stored, batch, self.keys), note)
        parts = self.table.parts_of(batch, expired(self.read(), as_of, days))
        return self.table.update(parts, lambda stored: expire(upsert(stored, batch, self.keys), as_of, days), note)

    def expire(self, as_of, days: int = 30) -> DataFrame:
        """Rewrite the partitions that hold records older than ``days`` days before ``as_of``, without them."""
        return self.table.update(self.table.parts_of(expired(self.read(), as_of, days)), lambda stored: expire(stored, as_of, days))

    def replace(self, records: DataFrame) -> DataFrame:
        """Write ``records`` as the whole next version (e.g. after a change of ids)."""
        return self.table.replace(records)


def write_elasticsearch(
    recs: DataFrame,
    resource: str = "recommended/users_recomm",
    id_field: str = "recommid",
    options: dict | None = None,
) -> None:
    """Index recommendation documents in Elasticsearch, one per ``id_field``.

    Needs the elasticsearch-spark connector on the classpath and node settings
    (``es.nodes`` ...) in ``options``.  The index is created when absent and a
    document with an existing id is replaced.  Any write error raises.
    """
    opts = {
        "es.resource": resource,
        "es.mapping.id": id_field,
        "es.index.auto.create": "true",
        "es.write.operation": "index",
    }
    opts.update(options or {})
    recs.select(*RECORD_COLUMNS).write.format("org.elasticsearch.spark.sql").options(**opts).mode(
        "append"
    ).save()
