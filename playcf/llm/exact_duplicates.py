"""Exact deduplication through a cuckoo-filter index of live text digests.

The index lies spread over segments by digest.  In each segment a cuckoo filter
keeps a short mark per stored digest in one of two buckets, next to the stored
content of that bucket.  A lookup that finds no mark is new for certain; a mark
that matches is verified against the digest stored in its slot.  Digests can be
removed again, and a full filter grows by placing its stored keys anew.

A text of which a third of the corpus are copies does not weigh on one segment:
its rows are combined before they are dealt out, to at most ``SALTS`` rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playcf.llm.text import ASCII_LOWER
from playcf.session import stage_table, table_path

#: Rows that one digest can have after combining, and digests that a segment is made for.
SALTS, SEGMENT_KEYS = 64, 50_000
#: Stands for a null ``doc_id``, below all others.
NO_ID = -(2**63)
ENTRY = "digest binary, keep_id long, group_size long"


class CuckooIndex:
    """Digests with a payload, found by 16-bit marks in two candidate buckets of four slots."""

    SLOTS, KICKS = 4, 200

    def __init__(self, expected: int = 0):
        self._reset(max(2, 1 << (max(1, expected * 5 // 16) - 1).bit_length()))

    def _reset(self, n_buckets: int) -> None:
        self.n_buckets = n_buckets
        self.marks = [0] * (n_buckets * self.SLOTS)
        self.entries: list = [None] * (n_buckets * self.SLOTS)

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark * 0x5BD1E995)) & (self.n_buckets - 1)

    def _mark(self, digest: bytes) -> tuple[int, int]:
        return int.from_bytes(digest[8:10], "big") or 1, int.from_bytes(digest[:8], "big") & (self.n_buckets - 1)

    def _slot(self, digest: bytes) -> int:
        """The slot that holds the digest, or -1: marks first, then the stored content."""
        mark, bucket = self._mark(digest)
        for b in (bucket, self._other(bucket, mark)):
            for slot in range(b * self.SLOTS, (b + 1) * self.SLOTS):
                if self.marks[slot] == mark and self.entries[slot][0] == digest:
                    return slot
        return -1

    def get(self, digest: bytes) -> list | None:
        slot = self._slot(digest)
        return None if slot < 0 else self.entries[slot]

    def remove(self, digest: bytes) -> bool:
        slot = self._slot(digest)
        if slot >= 0:
            self.marks[slot], self.entries[slot] = 0, None
        return slot >= 0

    def insert(self, entry: list) -> None:
        """Stores an entry whose digest, its first item, is not in the index."""
        mark, bucket = self._mark(entry[0])
        for kick in range(self.KICKS):
            for b in (bucket, self._other(bucket, mark)):
                for slot in range(b * self.SLOTS, (b + 1) * self.SLOTS):
                    if not self.marks[slot]:
                        self.marks[slot], self.entries[slot] = mark, entry
                        return
            slot = self._other(bucket, mark) * self.SLOTS + kick % self.SLOTS
            mark, self.marks[slot] = self.marks[slot], mark
            entry, self.entries[slot] = self.entries[slot], entry
            bucket = slot // self.SLOTS
        stored = [e for e in self.entries if e is not None] + [entry]
        self._reset(2 * self.n_buckets)
        for e in stored:
            self.insert(e)

    def __iter__(self) -> Iterator[list]:
        return (e for e in self.entries if e is not None)


def _update_segment(stored: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    index = CuckooIndex(len(stored) + len(changes))
    for entry in stored[["digest", "keep_id", "group_size"]].itertuples(index=False):
        index.insert(list(entry))
    gone = changes["group_size"] < 0
    for digest, size in changes.loc[gone, ["digest", "group_size"]].itertuples(index=False):
        if found := index.get(digest):
            found[2] += size
            if found[2] <= 0:
                index.remove(digest)
    for digest, keep_id, size in changes.loc[~gone, ["digest", "keep_id", "group_size"]].itertuples(index=False):
        if found := index.get(digest):
            found[1], found[2] = max(found[1], keep_id), found[2] + size
        else:
            index.insert([digest, keep_id, size])
    return pd.DataFrame(list(index), columns=["digest", "keep_id", "group_size"])


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the SHA-256 ``digest`` of each whole text with A-Z lower-cased; null is the empty text."""
    lower = ASCII_LOWER.tobytes()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).fill_null("").cast(pa.large_binary())
            found = [hashlib.sha256(t.as_py().translate(lower)).digest() for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["doc_id", "digest"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(digest, "doc_id long, digest binary")


def update_index(entries: DataFrame | None, added: DataFrame, removed: DataFrame | None = None) -> DataFrame:
    """The index after a batch: documents of ``removed`` go first, then those of ``added`` enter.

    ``added`` has ``doc_id`` and ``digest``, ``removed`` has the ``digest`` of each document
    that goes.  Entries have the digest, the largest ``doc_id`` seen with it and the
    number of live documents; a digest leaves the index with its last document.
    """
    spark = added.sparkSession
    changes = added.groupBy("digest", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt")).agg(
        F.coalesce(F.max("doc_id"), F.lit(NO_ID)).alias("keep_id"), F.count("*").alias("group_size")
    ).drop("salt")
    if removed is not None:
        less = removed.groupBy("digest").agg(F.lit(NO_ID).alias("keep_id"), (-F.count("*")).alias("group_size"))
        changes = changes.unionByName(less)
    if entries is None:
        entries = spark.createDataFrame([], ENTRY)
    n = 1 + (added.count() + entries.count()) // SEGMENT_KEYS
    segment = F.pmod(F.xxhash64("digest"), F.lit(n)).alias("segment")
    return (
        entries.select("*", segment).groupBy("segment")
        .cogroup(changes.select("*", segment).groupBy("segment"))
        .applyInPandas(_update_segment, ENTRY)
    )


def duplicate_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per document: the document that stays for its text, and whether it is this one.

    Texts are equal when the same after lower-casing A-Z; the largest ``doc_id`` of
    equal texts stays.
    """
    digests = stage_table(text_digests(spark.read.parquet(table_path(source_dir, "documents"))), "digests")
    entries = update_index(None, digests)
    keep_id = F.nullif("keep_id", F.lit(NO_ID))
    return digests.join(entries, "digest").select(
        "doc_id", keep_id.alias("keep_id"), "group_size",
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
