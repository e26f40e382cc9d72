"""Removing passages that repeat across documents, by sorting suffixes.

A passage is any string of ``LENGTH`` bytes.  It goes from every document but the
one with the smallest id that holds it.  Sorting the suffixes at all bytes of a
corpus would write many times its size, so the work is narrowed first:

1. Each passage has an anchor: its ``ANCHOR`` consecutive bytes with the lowest
   hash.  Passages that follow each other mostly share it; together they form a
   stretch.  The same passage has the same anchor wherever it stands, so only
   stretches whose anchors agree can share passages.  Equal stretches are settled
   by hash, first within a task, then across the corpus.
2. Where anchors agree but stretches differ, at the ends of a repeated part, the
   suffixes at every byte are sorted and neighbours are compared in full.  Equal
   suffixes have equal anchors, so stretches travel whole to the task of their
   anchor and are taken apart there.  Only the suffixes of anchors with more than
   ``COMMON`` stretches are dealt out themselves, by range of their leading bytes,
   so that no task gets all of a common anchor.  Runs of equal suffixes that cross a
   border between ranges are settled by the suffixes at the borders.

Results are exact up to collisions of 88-bit hashes in step 1.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playcf.llm.decontamination import merge_spans
from playcf.llm.text import BLOCK_BYTES, mix, prefix_hashes, span_hashes, text_blocks, text_bytes
from playcf.session import stage_table, table_path

LENGTH, ANCHOR = 50, 24
#: Text whose stretches are compared in one task.
GROUP_BYTES = 8 << 20
#: Stretches of one anchor that are compared in one task.
COMMON = 20_000
#: Bytes kept of an anchor's and a stretch's hash.
ANCHOR_HASH, STRETCH_HASH = 6, 5


def _stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """First byte, number of passages, anchor hash and full hash of each stretch within the texts."""
    n = len(data) - LENGTH + 1
    if n < 1:
        return tuple(np.zeros(0, np.int64) for _ in range(2)) + tuple(np.zeros(0, np.uint64) for _ in range(2))
    words = np.ndarray(len(data) - 7, np.uint64, np.ascontiguousarray(data), strides=(1,))
    m = len(data) - ANCHOR + 1
    hashes = words[:m] * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(29)
    hashes += words[8 : m + 8]
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(31)
    hashes += words[16 : m + 16]
    hashes *= np.uint64(0x94D049BB133111EB)
    bits = np.uint64(len(data).bit_length())
    lowest = (hashes >> bits << bits) | np.arange(m, dtype=np.uint64)
    width, reach = 1, LENGTH - ANCHOR + 1
    while 2 * width <= reach:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    lowest = np.minimum(lowest[:n], lowest[reach - width : reach - width + n])
    anchor = lowest & np.uint64((1 << int(bits)) - 1)

    whole = np.ones(n, bool)
    for end in offsets[1:-1].tolist():
        whole[max(0, end - LENGTH + 1) : end] = False
    change = np.ones(n + 1, bool)
    change[1:-1] = (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1])
    edges = np.flatnonzero(change)
    starts, ends = edges[:-1], edges[1:]
    starts, ends = starts[whole[starts]], ends[whole[starts]]
    full = span_hashes(prefix_hashes(data), starts, ends + LENGTH - 1)
    return starts, ends - starts, mix(hashes[anchor[starts].astype(np.int64)]), full


def text_stretches(column: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """The stretches of each text; long texts are cut into pieces that overlap by a passage."""
    for _, _, data, offsets in text_blocks(column, BLOCK_BYTES):
        if len(offsets) == 2:
            pieces = range(0, max(1, len(data) - LENGTH + 1), BLOCK_BYTES)
            found = [_stretches(part := data[p : p + BLOCK_BYTES + LENGTH - 1], np.array([0, len(part)])) for p in pieces]
            yield np.concatenate([f[0] + p for f, p in zip(found, pieces, strict=True)]), *(np.concatenate(x) for x in list(zip(*found, strict=True))[1:])
            continue
        starts, *rest = _stretches(data, offsets)
        first = np.searchsorted(starts, offsets)
        for k in range(len(offsets) - 1):
            own = slice(first[k], first[k + 1])
            yield starts[own] - offsets[k], *(x[own] for x in rest)


def _pack(values: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of each number."""
    return np.ascontiguousarray(values.astype("<u8")).view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _unpack(blobs: list[bytes], width: int) -> np.ndarray:
    rows = np.frombuffer(b"".join(blobs), np.uint8).reshape(-1, width)
    full = np.zeros((len(rows), 8), np.uint8)
    full[:, :width] = rows
    return full.view("<u8")[:, 0]


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where a new run of equal keys begins."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return new


def _bundles(docs: DataFrame, n_groups: int) -> DataFrame:
    """Stretches bundled by group of anchors.  Those repeated within a batch are settled and leave without hashes."""

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("doc_id")
            for start, end, *_ in text_blocks(batch.column(1), GROUP_BYTES):
                yield from bundle_part(batch.slice(start, end - start))

    def bundle_part(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = list(text_stretches(batch.column(1)))
        sizes = np.array([len(f[0]) for f in found], np.int64)
        ids = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), sizes)
        number = np.concatenate([np.arange(n) for n in sizes])
        anchors, full = (np.concatenate([f[k] for f in found]) for k in (2, 3))
        key = anchors ^ full
        order = np.argsort(key, kind="stable")
        new = _runs(key[order])
        settled = np.zeros(len(key), bool)
        settled[order] = ids[order] > ids[order][new][np.cumsum(new) - 1]
        group = np.where(settled, n_groups + ids % n_groups, (anchors >> np.uint64(40)).astype(np.int64) % n_groups)
        order = np.argsort(group, kind="stable")
        cuts = np.flatnonzero(np.append(_runs(group[order]), True)) if len(order) else []
        rows = []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            own = order[a:b]
            docs_new = np.flatnonzero(np.append(_runs(ids[own]), True))
            hashed = not settled[own[0]]
            rows.append((
                int(group[own[0]]), ids[own][docs_new[:-1]].astype("<i8").tobytes(), np.diff(docs_new).astype("<i4").tobytes(),
                number[own].astype("<i4").tobytes(), _pack(anchors[own], ANCHOR_HASH) if hashed else b"", _pack(full[own], STRETCH_HASH) if hashed else b"",
            ))
        for k in range(0, len(rows), 64):
            columns = zip(*rows[k : k + 64], strict=True)
            kinds = [pa.int64(), *[pa.binary()] * 5]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["bucket", "ids", "counts", "numbers", "anchors", "stretches"])

    return docs.mapInArrow(bundle, "bucket long, ids binary, counts binary, numbers binary, anchors binary, stretches binary")


def _settle(bundles: pd.DataFrame) -> pd.DataFrame:
    """Per document the stretches that an earlier document has (``repeated``) and those to look at closely (``open``)."""
    join = lambda name, kind: np.frombuffer(b"".join(bundles[name]), kind)
    ids, numbers = np.repeat(join("ids", "<i8"), join("counts", "<i4")), join("numbers", "<i4")
    repeated, unsure = np.ones(len(ids), bool), np.zeros(len(ids), bool)
    if len(bundles["anchors"].iloc[0]):
        anchors, full = _unpack(list(bundles["anchors"]), ANCHOR_HASH), _unpack(list(bundles["stretches"]), STRETCH_HASH)
        order = np.lexsort((ids, full, anchors))
        ids, numbers, anchors, full = ids[order], numbers[order], anchors[order], full[order]
        new, new_anchor = _runs(anchors, full), _runs(anchors)
        repeated = ids > ids[new][np.cumsum(new) - 1]
        first = np.flatnonzero(new_anchor)
        several = (np.add.reduceat(new.astype(int), first) > 1) & (np.minimum.reduceat(ids, first) < np.maximum.reduceat(ids, first))
        unsure = several[np.cumsum(new_anchor) - 1] & ~repeated
    chosen = repeated | unsure
    ids, numbers, unsure = ids[chosen], numbers[chosen], unsure[chosen]
    order = np.argsort(ids, kind="stable")
    cuts = np.flatnonzero(np.append(_runs(ids[order]), True)) if len(ids) else np.zeros(1, int)
    parts = [order[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return pd.DataFrame({
        "doc_id": [int(ids[p[0]]) for p in parts],
        "repeated": [numbers[p][~unsure[p]].astype("<i4").tobytes() for p in parts],
        "open": [numbers[p][unsure[p]].astype("<i4").tobytes() for p in parts],
    })


def _locate(marked: DataFrame) -> DataFrame:
    """Turns numbers of stretches into the byte ``spans`` to remove and the ``stretches`` to compare, with their text."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("anchor", pa.int64()), ("text", pa.binary())]))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            spans, stretches = [], []
            for k, (first, size, anchors, _) in enumerate(text_stretches(batch.column(1))):
                repeated, unsure = (np.frombuffer(b"".join(batch.column(c)[k].as_py()), "<i4") for c in (2, 3))
                runs = merge_spans(zip(first[repeated].tolist(), (first[repeated] + size[repeated] + LENGTH - 1).tolist(), strict=True))
                spans.append([x for run in runs for x in run])
                text = data[offsets[k] : offsets[k + 1]].tobytes()
                cuts = zip(first[unsure].tolist(), (first[unsure] + size[unsure] + LENGTH - 1).tolist(), anchors[unsure].view(np.int64).tolist(), strict=True)
                stretches.append([{"start": a, "anchor": anchor, "text": text[a:b]} for a, b, anchor in cuts])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(pa.int32())), pa.array(stretches, kind)], ["doc_id", "spans", "stretches"])

    return marked.select("doc_id", "text", "repeated", "open").mapInArrow(
        locate, "doc_id long, spans array<int>, stretches array<struct<start: int, anchor: long, text: binary>>"
    )


def _suffixes(stretches: DataFrame) -> DataFrame:
    """The first ``LENGTH`` bytes of the suffix at each passage of the stretches."""
    offsets = F.explode(F.sequence(F.lit(0), F.octet_length("text") - LENGTH)).alias("offset")
    return stretches.select("doc_id", "start", "text", offsets).select(
        F.substring("text", F.col("offset") + 1, F.lit(LENGTH)).alias("suffix"), "doc_id", (F.col("start") + F.col("offset")).alias("start")
    )


def _repeated_suffixes(stretches: DataFrame) -> DataFrame:
    """Where suffixes of the stretches (``doc_id``, ``start``, ``anchor``, ``text``) also stand in a document with a smaller id."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(ids, starts, repeated, border):
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(starts, pa.int32()), pa.array(repeated, pa.bool_()), pa.array(border, pa.binary())], ["doc_id", "start", "repeated", "border"])

        last, least, runs = None, 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            column = batch.column(0)
            text = np.frombuffer(column.buffers()[2], np.uint8)[column.offset * LENGTH :][: len(column) * LENGTH].reshape(-1, LENGTH)
            ids = batch.column(1).to_numpy()
            new = np.ones(len(ids), bool)
            new[1:] = (text[1:] != text[:-1]).any(axis=1)
            new[0] = last != text[0].tobytes()
            run = np.cumsum(new)
            leasts = np.append(least, ids[new])
            repeated = ids > leasts[run]
            opening = (runs + run == 1) & ~repeated
            keep = repeated | opening
            border = [text[0].tobytes() if o else None for o in opening[keep]]
            yield rows(ids[keep], batch.column(2).to_numpy()[keep], repeated[keep], border)
            last, least, runs = text[-1].tobytes(), int(leasts[-1]), runs + int(run[-1])
        if last is not None:
            yield rows([least], [-1], [False], [last])

    n = int(stretches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    crowded = stage_table(stretches.groupBy("anchor").count().where(F.col("count") > COMMON).select("anchor"), "common_anchors")
    by_anchor = _suffixes(stretches.join(crowded, "anchor", "left_anti").repartition(n, "anchor"))
    by_range = _suffixes(stretches.join(crowded, "anchor", "left_semi")).repartitionByRange(n, "suffix", "doc_id")
    dealt = by_anchor.sortWithinPartitions("suffix", "doc_id").unionByName(by_range.sortWithinPartitions("suffix", "doc_id"))
    found = stage_table(dealt.mapInArrow(compare, "doc_id long, start int, repeated boolean, border binary"), "suffixes")
    borders = found.where("border is not null")
    least = borders.groupBy("border").agg(F.min("doc_id").alias("least"))
    across = borders.where("start >= 0").join(least, "border").where("doc_id > least")
    return found.where("repeated").select("doc_id", "start").unionByName(across.select("doc_id", "start"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per document that loses text: ``doc_id``, the byte ``spans`` removed and the bytes ``kept``.

    Null and short texts lose nothing.  Rows without an id neither lose text nor
    cost others any.  An id names one text; rows that repeat it lose the same.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    marks = _bundles(texts, 1 + size // GROUP_BYTES).groupBy("bucket").applyInPandas(_settle, "doc_id long, repeated binary, open binary")
    marks = marks.groupBy("doc_id").agg(F.collect_list("repeated").alias("repeated"), F.collect_list("open").alias("open"))
    located = stage_table(_locate(texts.join(marks.hint("merge"), "doc_id")), "located")
    stretches = located.select("doc_id", F.explode("stretches").alias("s")).select("doc_id", "s.*")
    more = _repeated_suffixes(stretches).groupBy("doc_id").agg(F.collect_list("start").alias("more"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for text, known, starts in zip(batch.column(1), batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                runs = merge_spans([*zip(known[::2], known[1::2], strict=True), *((s, s + LENGTH) for s in starts or [])])
                text, rest, last = text.as_py().encode(), [], 0
                for a, b in runs:
                    rest.append(text[last:a])
                    last = b
                spans.append([x for run in runs for x in run])
                kept.append(b"".join([*rest, text[last:]]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(pa.int32())), pa.array(kept, pa.binary())], ["doc_id", "spans", "kept"])

    removals = located.select("doc_id", "spans").dropDuplicates(["doc_id"]).join(more, "doc_id", "left").where("size(spans) > 0 or more is not null")
    joined = texts.join(removals.hint("merge"), "doc_id").select("doc_id", "text", "spans", "more")
    return joined.mapInArrow(cut, "doc_id long, spans array<int>, kept binary")


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones, and the hash of what is left of it."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    text = F.coalesce("text", F.lit(""))
    whole = stage_table(docs.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text.cast("binary"), 256).alias("sha")), "whole")
    cut = remove_repeats(docs).select(
        "doc_id", F.sha2("kept", 256).alias("kept_sha"), (F.size("spans") / 2).cast("long").alias("spans"), F.octet_length("kept").cast("long").alias("left")
    ).dropDuplicates(["doc_id"])
    return whole.join(cut, "doc_id", "left").select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.coalesce("left", "n_bytes")).alias("n_removed"),
        F.coalesce("spans", F.lit(0)).cast("long").alias("n_spans"), F.coalesce("kept_sha", "sha").alias("kept_sha256"),
    )
