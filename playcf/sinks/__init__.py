"""Table writers: snapshots, text tables and keyed recommendation stores."""

from playcf.sinks.bulk_files import read_bulk_files, write_bulk_files
from playcf.sinks.snapshots import SnapshotTable
from playcf.sinks.writers import (
    KeyedStore,
    append_text_table,
    expire_recommendations,
    replace_parquet,
    save_bucketed,
    save_usage_shares,
    upsert_recommendations,
    write_elasticsearch,
)

__all__ = [
    "KeyedStore",
    "SnapshotTable",
    "append_text_table",
    "expire_recommendations",
    "read_bulk_files",
    "replace_parquet",
    "save_bucketed",
    "save_usage_shares",
    "upsert_recommendations",
    "write_bulk_files",
    "write_elasticsearch",
]
