"""Merging recommendation records into the store continuously.

Each micro-batch is reduced to one winner per key (largest timestamp, then
pref) and appended under its batch id.  The winners are then folded into the
store, a partitioned table that notes which batches it holds.  A fold rewrites
only the partitions of users with new records: for every key with new records, the best of the new records and of any
record an earlier batch put there replaces all stored rows of that key; other
keys stay unchanged.  A later batch therefore never replaces a record by one
with a smaller timestamp, and the final store equals one batch merge of all
records, whatever the batch boundaries or arrival order.  Each fold touches
the store once and reads only the batches since the last fold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playcf.operators.store import PAIR_KEY, RECORD_COLUMNS, latest_per_key
from playcf.session import job_dir
from playcf.sinks.partitioned import PartitionedTable
from playcf.sinks.snapshots import path_exists
from playcf.sources.schemas import RECOMMENDATIONS
from playcf.sources.tables import read_table
from playcf.streaming.common import batch_path, read_stream, run_available, write_batch

# Store rows plus whether the row came from the stream (and may be outbid by a later batch).
_STORE = T.StructType(RECOMMENDATIONS.fields + [T.StructField("_streamed", T.BooleanType())])


def fold_winners(stored: DataFrame, winners: DataFrame, keys=PAIR_KEY) -> DataFrame:
    """Store rows after new per-key winners arrive (see the module notes)."""
    keys = list(keys)
    earlier = stored.where(F.col("_streamed")).join(winners.select(*keys).distinct(), keys, "left_semi")
    best = latest_per_key(earlier.select(*RECORD_COLUMNS).unionByName(winners.select(*RECORD_COLUMNS)), keys)
    kept = stored.join(best.select(*keys), keys, "left_anti")
    return kept.unionByName(best.withColumn("_streamed", F.lit(True)))


def streaming_store_upsert(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    keys=PAIR_KEY,
    compact_every: int = 1,
) -> DataFrame:
    """Stream ``rec_updates`` into a store that starts as ``user_recs``; return the final store.

    Winners are folded into the store every ``compact_every`` micro-batches and
    at the end of the run; between folds they are already durable.
    """
    work = work_dir or job_dir(spark, "streaming_store_upsert")
    store = PartitionedTable(spark, f"{work}/users_recomm", _STORE, keys[0])
    winners_root = f"{work}/winners"
    if not store.versions():
        seed = read_table(spark, source_dir, "user_recs").select(*RECORD_COLUMNS)
        store.replace(seed.withColumn("_streamed", F.lit(False)), {"batches": 0})

    def fold(upto: int) -> None:
        done = store.note()["batches"]
        if done > upto:
            return
        paths = [batch_path(winners_root, b) for b in range(done, upto + 1)]
        paths = [p for p in paths if path_exists(spark, f"{p}/_SUCCESS")]
        if paths:
            winners = spark.read.schema(RECOMMENDATIONS).parquet(*paths).select(*RECORD_COLUMNS)
            store.update(store.parts_of(winners), lambda stored: fold_winners(stored, winners, keys), {"batches": upto + 1})

    last = {"batch": None}

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_batch(latest_per_key(batch, keys), winners_root, batch_id)
        last["batch"] = batch_id
        if (batch_id + 1) % compact_every == 0:
            fold(batch_id)

    stream = read_stream(spark, source_dir, "rec_updates", RECOMMENDATIONS, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(merge), f"{work}/checkpoint")
    if last["batch"] is not None:
        fold(last["batch"])
    return store.read().select(*RECORD_COLUMNS)
