"""Jobs over the recommendation store (``user_recs``) and incoming batches (``rec_updates``).

Store jobs seed a partitioned store from ``user_recs`` in their work folder
(once), apply their change as a new version that rewrites only the partitions it
touches, and return the store read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playcf.operators import store as ops
from playcf.operators.evaluation import precision_recall, user_hits
from playcf.plans.daily import DEFAULT_AS_OF
from playcf.session import job_dir
from playcf.sinks.bulk_files import read_bulk_files, write_bulk_files
from playcf.sinks.writers import KeyedStore, append_text_table
from playcf.sources.tables import read_table


def _store(spark: SparkSession, source_dir: str, work: str, keys) -> KeyedStore:
    store = KeyedStore(spark, f"{work}/users_recomm", keys=keys)
    store.seed(read_table(spark, source_dir, "user_recs"))
    return store


def store_upsert(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Merge ``rec_updates`` into the store by (userid, itemid) as a new version."""
    work = work_dir or job_dir(spark, "store_upsert")
    store = _store(spark, source_dir, work, ops.PAIR_KEY)
    return store.write(read_table(spark, source_dir, "rec_updates"))


def keyed_store_export(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write ``rec_updates`` into the document store with ``recommid`` as document id.

    A new record replaces the stored document with the same id; every other
    document stays.  For an Elasticsearch index use
    ``playcf.sinks.write_elasticsearch`` with the same records.
    """
    work = work_dir or job_dir(spark, "keyed_store_export")
    store = _store(spark, source_dir, work, ("recommid",))
    return store.write(read_table(spark, source_dir, "rec_updates"))


def bulk_document_export(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write the latest record of each id in ``rec_updates`` to bulk-load files, and return their documents."""
    path = f"{work_dir or job_dir(spark, 'bulk_document_export')}/bulk-{uuid.uuid4().hex}"
    write_bulk_files(read_table(spark, source_dir, "rec_updates"), path)
    return read_bulk_files(spark, path)


def store_expire(
    spark: SparkSession,
    source_dir: str,
    as_of: str = DEFAULT_AS_OF,
    days: int = 30,
    work_dir: str | None = None,
) -> DataFrame:
    """Drop from the store records older than ``days`` days before ``as_of``."""
    work = work_dir or job_dir(spark, "store_expire")
    store = _store(spark, source_dir, work, ("recommid",))
    return store.expire(as_of, days)


def store_maintenance(
    spark: SparkSession,
    source_dir: str,
    as_of: str = DEFAULT_AS_OF,
    days: int = 30,
    work_dir: str | None = None,
) -> DataFrame:
    """Nightly upkeep: merge the new batch by (userid, itemid), then expire old records.

    Both steps go into one version, so readers never see the merged but
    unexpired state, and a rerun with the same batch writes the same contents.
    """
    work = work_dir or job_dir(spark, "store_maintenance")
    store = _store(spark, source_dir, work, ops.PAIR_KEY)
    return store.write(read_table(spark, source_dir, "rec_updates"), as_of, days)


def text_table_export(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Append ``rec_updates`` to a tab-delimited text table of user, game and score."""
    work = work_dir or job_dir(spark, "text_table_export")
    return append_text_table(read_table(spark, source_dir, "rec_updates"), f"{work}/user_recomm")


def migrate_recommids(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Rewrite the store to separator-style ids, one document per user and game."""
    work = work_dir or job_dir(spark, "migrate_recommids")
    store = _store(spark, source_dir, work, ops.PAIR_KEY)
    return store.replace(ops.migrate_recommids(store.read()))


def top_n_stored_recs(spark: SparkSession, source_dir: str, n: int = 3) -> DataFrame:
    """Each user's ``n`` best stored recommendations, ranked."""
    return ops.top_n_stored(read_table(spark, source_dir, "user_recs"), n)


def top_half_stored_recs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The better half of each user's stored recommendations."""
    return ops.top_fraction_stored(read_table(spark, source_dir, "user_recs"), 0.5)


def user_recommendation_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """One ranked list per user for serving, from the migrated store."""
    migrated = ops.migrate_recommids(read_table(spark, source_dir, "user_recs"))
    return ops.user_recommendation_lists(migrated)


def _truth(spark: SparkSession, source_dir: str) -> DataFrame:
    prefs = read_table(spark, source_dir, "user_prefs")
    return prefs.where(F.col("userid").isNotNull() & F.col("itemid").isNotNull())


def stored_user_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: stored recommendations, preferred games and their multiset overlap."""
    return user_hits(read_table(spark, source_dir, "user_recs"), _truth(spark, source_dir))


def stored_precision_recall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Micro-averaged precision and recall of the store against the preference feed."""
    return precision_recall(read_table(spark, source_dir, "user_recs"), _truth(spark, source_dir))
