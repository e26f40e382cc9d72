"""Near-duplicate groups by circulant MinHash.

A document is the set of its distinct word shingles.  Two permutations make its
whole signature: the first scatters the shingles over ``POSITIONS`` places; the
second gives each place a rank, and is shifted by one place for each further
coordinate of the signature, which is the lowest rank among the document's
places.  Bands of coordinates that agree bring documents together.

With ``BANDS`` bands of ``ROWS`` coordinates, a pair at a similarity of 0.8 misses
all bands with a chance of 3 in a million.  Every link is verified on the full
sets.  No group is expanded into all its pairs:

* documents with equal sets are one node from the start;
* in each band bucket, all members are compared with one hub, the member that
  shares most buckets with others (of edited copies, usually the original);
* members that the hub doesn't reach are searched again among themselves, with
  a hub of their own, for as long as that finds links;
* what can still be linked in a bucket is found by what its members add to the
  hub or lack from it.  Two alike documents of which the hub is alike to one at
  most always share such a difference, so no link within a bucket is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playcf.llm.text import ASCII_LOWER, NOT_SPACE, find_words, hash_runs, hash_words, mix, text_blocks
from playcf.session import stage_table, table_path

BANDS, ROWS = 42, 6
POSITION_BITS = 20
POSITIONS = 1 << POSITION_BITS


def _shifted_ranks() -> np.ndarray:
    """Row p holds the ranks of place p under each shift of the second permutation."""
    ranks = np.random.default_rng(7).permutation(POSITIONS).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[: BANDS * ROWS - 1]]), BANDS * ROWS)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    Words lie between white space, with A-Z lower-cased.  A text of fewer words
    than a shingle is one shingle; one without words, or null, has none.
    """
    for _, _, data, offsets in text_blocks(column):
        data = ASCII_LOWER[data]
        starts, ends, first = find_words(data, offsets, NOT_SPACE)
        hashes = hash_words(data, starts, ends)
        runs = hash_runs(hashes, words)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if b - a >= words:
                yield np.unique(runs[a : b - words + 1])
            else:
                yield hash_runs(hashes[a:b], b - a) if b > a else runs[:0]


def signature(shingles: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The lowest rank under each shift, over all shingles of a set that isn't empty."""
    places = shingles >> np.uint64(64 - POSITION_BITS)
    lowest = ranks[places[:256]].min(axis=0)
    for k in range(256, len(places), 256):
        np.minimum(lowest, ranks[places[k : k + 256]].min(axis=0), out=lowest)
    return lowest


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of each signature; keys of different bands don't meet."""
    bands = signatures.reshape(len(signatures), BANDS, ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bands.shape[:2])
    for k in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, k])
    return keys.view(np.int64)


def sketch(docs: DataFrame, words: int) -> DataFrame:
    """Per document the size of its shingle set, a digest of the set and its band keys (null for empty sets)."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = _shifted_ranks()
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for s in shingle_sets(batch.column(1), words):
                sizes.append(len(s))
                digests.append(hashlib.blake2b(s, digest_size=16).digest() if len(s) else None)
                if len(s):
                    signatures.append(signature(s, ranks))
            keys = band_keys(np.array(signatures, np.uint32).reshape(-1, BANDS * ROWS)).ravel()
            ends = np.concatenate([[0], np.cumsum(np.array(sizes, np.int64) > 0) * BANDS]).astype(np.int32)
            bands = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), bands],
                ["doc_id", "n_shingles", "digest", "bands"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        make, "doc_id long, n_shingles long, digest binary, bands array<long>"
    )


def _sets(docs: DataFrame, words: int) -> DataFrame:
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                part = batch.slice(k, 1000)
                sets = list(shingle_sets(part.column(1), words))
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                values = pa.array(np.concatenate(sets).view(np.int64))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(pa.array(ends), values)], ["node", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(make, "node long, shingles array<long>")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with over any number of links.

    Each round takes the smallest label among the neighbours, then the label of
    that label, so chains shorten by half.  The rounds are written out, which
    keeps the plan short and lets a lost executor's work be read again.
    """
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    both = both.unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("other")))
    labels = both.groupBy("node").agg(F.least("node", F.min("other")).alias("component"))
    while True:
        of = labels.select(F.col("node").alias("other"), F.col("component").alias("label"))
        near = both.join(of, "other").groupBy("node").agg(F.min("label").alias("other"))
        lower = near.join(of, "other").select("node", F.least("other", "label").alias("lower"))
        labels = stage_table(
            labels.join(lower, "node").select("node", F.least("component", "lower").alias("component"), (F.col("lower") < F.col("component")).alias("changed")),
            "labels",
        )
        if labels.where("changed").isEmpty():
            return labels.select("node", "component")


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` with ``linked``: whether their full sets are similar enough."""
    of_a, of_b = (sets.select(F.col("node").alias(k), F.col("shingles").alias(f"of_{k}")) for k in "ab")
    both = F.size(F.array_intersect("of_a", "of_b"))
    linked = 100 * both >= percent * (F.size("of_a") + F.size("of_b") - both)
    return pairs.join(of_a, "a").join(of_b, "b").select("a", "b", linked.alias("linked"))


def _linked_members(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Verified links between the members of each bucket and its hub.

    Each node is first compared with the most central of its hubs, which settles
    groups of many copies at one comparison a node; then with its other hubs,
    unless both already hang on the same one.
    """
    small, large = F.least("rank.size", "hub.size"), F.greatest("rank.size", "hub.size")
    pairs = stage_table(
        members.where((F.col("hub.group") != F.col("rank.group")) & (100 * small >= percent * large))
        .select(F.col("hub.node").alias("a"), F.col("node").alias("b"), F.col("hub.weight").alias("weight")).distinct(),
        "pairs",
    )
    if pairs.isEmpty():
        return pairs.select("a", "b")
    best = pairs.groupBy("b").agg(F.max(F.struct("weight", "a")).alias("best")).select("b", F.col("best.a").alias("a"))
    tried = stage_table(_compared(best, sets, percent), "tried")
    hangs_on = F.when(F.col("linked"), F.col("a")).otherwise(F.col("b"))
    rest = (
        pairs.join(tried.select("b", F.col("a").alias("best"), hangs_on.alias("on_b")), "b")
        .join(tried.select(F.col("b").alias("a"), hangs_on.alias("on_a")), "a", "left")
        .where((F.col("a") != F.col("best")) & (F.col("on_b") != F.coalesce("on_a", "a"))).select("a", "b")
    )
    return stage_table(tried.unionByName(_compared(rest, sets, percent)).where("linked").select("a", "b"), "found")


def _differences(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """One row per ``hub``, ``node`` and ``shingle`` that only one of them has, as far as a search needs them.

    Shingles that the node adds come first, as fewer others share them, then those it
    lacks; ``place`` counts them and ``n`` is their number.  Alike nodes x and y share
    (n_x + n_y - |x xor y|) / 2 differences.  From that and the limits of size and
    likeness follows the least number that a node shares with any partner, and all
    but that many, plus one, are enough to meet it.
    """
    of_hub, of_node = (sets.select(F.col("node").alias(k), F.col("shingles").alias(f"of_{k}")) for k in ("hub", "node"))
    both = pairs.join(of_hub, "hub").join(of_node, "node").select(
        "hub", "node", "group", "apart", F.size("of_node").alias("size"), F.size("of_hub").alias("hub_size"),
        F.concat(F.array_except("of_node", "of_hub"), F.array_except("of_hub", "of_node")).alias("all"),
    )
    n = F.size("all")
    linked = (100 + percent) * n <= (100 - percent) * (F.col("size") + F.col("hub_size"))
    needed = F.when(linked, n - F.floor(n * percent / (100 + percent))).otherwise(F.floor((100 - percent) * F.col("size") / percent) + 1)
    return both.select(
        "hub", "node", "group", "apart", "size", n.alias("n"), F.posexplode(F.slice("all", 1, F.least(n, needed).cast("int"))).alias("place", "shingle")
    )


def _links_beside_hubs(members: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Verified links between members of a bucket that are in different groups, neither of them its hub.

    ``members`` have been compared with the ``hub`` of their bucket.
    """
    of_hub = groups.select(F.col("node").alias("hub"), F.col("component").alias("hubs"))
    members = (
        members.join(groups, "node", "left").join(of_hub, "hub", "left")
        .select("bucket", "hub", "node", F.coalesce("component", "node").alias("group"), F.coalesce("hubs", "hub").alias("hubs"))
    )
    open_ones = members.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("bucket")
    pairs = stage_table(
        members.join(open_ones, "bucket", "left_semi").select("hub", "node", "group", (F.col("group") != F.col("hubs")).alias("apart")).distinct(),
        "open_members",
    )
    rows = stage_table(_differences(pairs, sets, percent), "differences")
    mixed = rows.groupBy("hub", "shingle").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    rows = stage_table(rows.join(mixed.select("hub", "shingle").hint("merge"), ["hub", "shingle"], "left_semi"), "shared_differences")
    a, b = (rows.select("hub", "shingle", "apart", *(F.col(c).alias(f"{c}_{k}") for c in ("node", "group", "size", "n", "place"))) for k in "ab")
    total = F.col("size_a") + F.col("size_b")
    shared = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
    found = (
        a.where("apart").drop("apart").join(b.withColumnRenamed("apart", "b_apart").hint("merge"), ["hub", "shingle"])
        .where((F.col("group_a") != F.col("group_b")) & (~F.col("b_apart") | (F.col("node_a") < F.col("node_b"))))
        .where((100 + percent) * (F.col("n_a") + F.col("n_b") - 2 * shared) <= (100 - percent) * total)
        .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()
    )
    return stage_table(_compared(stage_table(found, "open_pairs"), sets, percent).where("linked").select("a", "b"), "found")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document its set size, the smallest ``doc_id`` of its group, and whether it is the one kept.

    Documents are linked when their sets share ``percent`` of their union at least;
    a group is all that links connect.  Documents without words stay alone.  Both
    sides of the joins hinted ``merge`` grow with the corpus, so neither is broadcast.
    """
    sketches = stage_table(sketch(docs, words), "sketches")
    nodes = sketches.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("node"))
    nodes = stage_table(nodes, "nodes")
    bands = (
        sketches.join(nodes.select(F.col("node").alias("doc_id")).hint("merge"), "doc_id", "left_semi")
        .select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("size"), F.explode("bands").alias("bucket"))
    )
    shared = bands.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = stage_table(bands.join(shared.hint("merge"), "bucket"), "members")
    weight = stage_table(members.groupBy("node").agg(F.sum("n").alias("weight")), "weight")
    members = members.join(weight, "node").select("bucket", "node", F.struct("weight", "node", "size", F.col("node").alias("group")).alias("rank"))
    alike = docs.join(weight.select(F.col("node").alias("doc_id")).hint("merge"), "doc_id", "left_semi")
    sets = stage_table(_sets(alike, words), "sets")

    links = compared = None
    groups = weight.select("node", F.col("node").alias("component"))
    while True:
        hubs = members.groupBy("bucket").agg(F.max("rank").alias("hub"))
        members = members.join(hubs, "bucket")
        if compared is None:
            compared = members.where("node != hub.node").select("bucket", "node", F.col("hub.node").alias("hub"))
        found = _linked_members(members, sets, percent)
        if found.isEmpty():
            break
        links = found if links is None else links.unionByName(found)
        groups = components(links)
        own = groups.select("node", F.col("component").alias("own"))
        hub = groups.select(F.col("node").alias("hub_node"), F.col("component").alias("hubs"))
        group = F.coalesce("own", "node")
        members = stage_table(
            members.withColumn("hub_node", F.col("hub.node"))
            .join(own, "node", "left").join(hub, "hub_node", "left").where(group != F.coalesce("hubs", "hub_node"))
            .select("bucket", "node", F.struct("rank.weight", "node", "rank.size", group.alias("group")).alias("rank")),
            "members",
        )
    found = _links_beside_hubs(compared, groups, sets, percent)
    if not found.isEmpty():
        groups = components(found if links is None else links.unionByName(found))
    result = sketches.drop("bands").join(nodes, "digest", "left").join(groups, "node", "left")
    result = result.withColumn("node", F.coalesce("component", "node"))
    group = F.coalesce("node", "doc_id")
    return result.select("doc_id", "n_shingles", group.alias("component_id"), group.eqNullSafe(F.col("doc_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that another of their group stands for.

    Rows that repeat an id stay or go together; rows without an id stay.
    """
    groups = near_duplicate_groups(docs, words, percent)
    return docs.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents over shingles of four words."""
    return near_duplicate_groups(spark.read.parquet(table_path(source_dir, "documents")), words=4)
