"""Removing runs of words that an earlier document has, with suffix automata.

A window is ``WINDOW`` consecutive words of a document.  A word goes if it lies in
a window that also stands in a document with a smaller id.

1. *Reference passages.*  Each window has an anchor, its ``ANCHOR`` consecutive words
   with the lowest hash; windows in a row mostly share it and form one passage.
   Equal windows have equal anchors, so only passages whose anchor stands in several
   documents can hold a repeated window.  Each distinct one is taken once, however
   many copies it has, with the earliest document that holds it.
2. *Automata.*  The passages are dealt by anchor to shards of bounded size.  The
   suffix automaton of a shard knows every run of words in its passages and the
   earliest document with it.  Reading the passages with it gives, at each word, the
   longest run that ends there; runs of a window or more show in which document
   each window stands first.
3. *Removal.*  Every document looks up its passages, and loses the windows that stand
   first in an earlier one.

An automaton meets only the passages that share an anchor with it, since sending each
to all documents would read the corpus once per shard.  Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playcf.llm.decontamination import merge_spans
from playcf.llm.lookup import look_up
from playcf.llm.text import NOT_SPACE, find_words, hash_words, mix, running_hashes, span_hashes, text_blocks
from playcf.session import stage_table, table_path

WINDOW, ANCHOR = 50, 12
#: Windows whose anchors are found at once; longer texts are cut.
PIECE = 1 << 20
#: Words that one automaton holds, but for passages of one anchor, which stay together.
SHARD_WORDS = 100_000
#: An anchor with more distinct passages than this, as at the edges of a passage that many
#: different documents contain, is given up: each of its windows becomes an anchor of its own.
MOST_PASSAGES = 500

_KEY = ["doc_id", "text_id"]
_PASSAGE = ["anchor", "content"]


def _text_words(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Byte starts, byte ends and hashes of the words of each text."""
    for _, _, data, offsets in text_blocks(column):
        starts, ends, first = find_words(data, offsets, NOT_SPACE)
        hashes = hash_words(data, starts, ends)
        for k in range(len(offsets) - 1):
            own = slice(first[k], first[k + 1])
            yield starts[own] - offsets[k], ends[own] - offsets[k], hashes[own]


def passages(words: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """First word, number of windows, anchor hash and content hash of the passages of one text."""
    found = []
    for at in range(0, len(words) - window + 1, PIECE):
        part = words[at : at + PIECE + window - 1]
        n = len(part) - window + 1
        sums = running_hashes(part)
        first = np.arange(len(part) - anchor + 1)
        runs = span_hashes(sums, first, first + anchor)
        # The place in the lowest bits makes the first of equal runs the lowest.
        lowest = (runs >> np.uint64(24) << np.uint64(24)) | first.astype(np.uint64)
        width, reach = 1, window - anchor + 1
        while 2 * width <= reach:
            lowest = np.minimum(lowest[:-width], lowest[width:])
            width *= 2
        lowest = np.minimum(lowest[:n], lowest[reach - width : reach - width + n]) & np.uint64((1 << 24) - 1)
        starts = np.flatnonzero(np.diff(lowest, prepend=np.uint64(1 << 24)))
        ends = np.append(starts[1:], n)
        found.append((starts + at, ends - starts, runs[lowest[starts].astype(np.int64)], span_hashes(sums, starts, ends + window - 1)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2


def _passage_rows(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    """One row per passage of each document."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [passages(words, window, anchor) for _, _, words in _text_words(batch.column(2))]
            if found:
                rows = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
                starts, sizes, anchors, contents = (np.concatenate(x) for x in zip(*found, strict=True))
                arrays = [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(starts, pa.int32()), pa.array(sizes, pa.int32()),
                          pa.array(anchors.view(np.int64)), pa.array(contents.view(np.int64))]
                yield pa.RecordBatch.from_arrays(arrays, [*_KEY, "start", "size", *_PASSAGE])

    return docs.select(*_KEY, "text").mapInArrow(find, "doc_id long, text_id long, start int, size int, anchor long, content long")


def _marked(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """Documents that have rows in ``marks``, once each, with an array of the other columns of those rows."""
    others = [c for c in marks.columns if c not in _KEY]
    grouped = marks.groupBy(*_KEY).agg(F.collect_list(F.struct(*others)).alias("marks"))
    return docs.join(grouped.hint("merge"), _KEY).dropDuplicates(_KEY).select(*_KEY, "text", "marks")


def _single_windows(marked: DataFrame, window: int) -> DataFrame:
    """Every window of the marked passages as a passage of its own."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, (_, _, words) in enumerate(_text_words(batch.column(2))):
                starts = np.concatenate([np.arange(m["start"], m["start"] + m["size"]) for m in batch.column(3)[k].as_py()])
                hashes = pa.array(span_hashes(running_hashes(words), starts, starts + window).view(np.int64))
                ids = [pa.repeat(batch.column(c)[k], len(starts)) for c in range(2)]
                arrays = [*ids, pa.array(starts, pa.int32()), pa.array(np.ones(len(starts)), pa.int32()), hashes, hashes]
                yield pa.RecordBatch.from_arrays(arrays, [*_KEY, "start", "size", *_PASSAGE])

    return marked.mapInArrow(split, "doc_id long, text_id long, start int, size int, anchor long, content long")


def _passage_words(marked: DataFrame, window: int) -> DataFrame:
    """The hashed words of each marked passage."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, (_, _, words) in enumerate(_text_words(batch.column(2))):
                marks, doc = batch.column(3)[k].as_py(), batch.column(0)[k].as_py()
                columns = ([m["anchor"] for m in marks], [m["content"] for m in marks], [doc] * len(marks),
                           [words[m["start"] : m["start"] + m["size"] + window - 1].tobytes() for m in marks])
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], [*_PASSAGE, "doc_id", "words"])

    return marked.mapInArrow(cut, "anchor long, content long, doc_id long, words binary")


class SuffixAutomaton:
    """Accepts every run of words of its passages and knows the lowest document that has it."""

    def __init__(self, passages: list[tuple[int, list[int]]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, first = [-1], [0], [np.iinfo(np.int64).max]
        last = 0
        for k, (doc, words) in enumerate(passages):
            # A word that no text has keeps runs from crossing into the next passage.
            for word in (*words, -1 - k):
                last = self._append(last, word, first, doc)
        self.first = first
        for state in np.argsort(self.length, kind="stable")[:0:-1].tolist():
            up = self.link[state]
            if first[state] < first[up]:
                first[up] = first[state]

    def _append(self, last: int, word: int, first: list[int], doc: int) -> int:
        following, link, length = self.next, self.link, self.length
        new = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        first.append(doc)
        at = last
        while at >= 0 and word not in following[at]:
            following[at][word] = new
            at = link[at]
        if at >= 0:
            to = following[at][word]
            if length[to] != length[at] + 1:
                part = len(following)
                following.append(dict(following[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                first.append(np.iinfo(np.int64).max)
                link[to] = part
                while at >= 0 and following[at].get(word) == to:
                    following[at][word] = part
                    at = link[at]
                to = part
            link[new] = to
        return new

    def earliest(self, words: list[int], window: int) -> Iterator[tuple[int, int]]:
        """(first word, lowest document) of each window of ``words`` that stands in a passage."""
        following, link, length = self.next, self.link, self.length
        state = matched = 0
        for k, word in enumerate(words):
            while state and word not in following[state]:
                state = link[state]
                matched = length[state]
            if word in following[state]:
                state, matched = following[state][word], matched + 1
            if matched >= window:
                while length[link[state]] >= window:
                    state = link[state]
                    matched = length[state]
                yield k + 1 - window, self.first[state]


def _read_shards(pieces: DataFrame, window: int) -> DataFrame:
    """Per passage, runs of windows (``first``, ``n``) with the lowest document that has them (``doc``)."""
    kind = pa.list_(pa.struct([("first", pa.int32()), ("n", pa.int32()), ("doc", pa.int64())]))

    def read(shard: list[tuple[int, int, int, list[int]]]) -> pa.RecordBatch:
        automaton = SuffixAutomaton([(doc, words) for *_, doc, words in shard])
        found = []
        for *_, words in shard:
            runs: list[dict[str, int]] = []
            for at, doc in automaton.earliest(words, window):
                if runs and runs[-1]["doc"] == doc and runs[-1]["first"] + runs[-1]["n"] == at:
                    runs[-1]["n"] += 1
                else:
                    runs.append({"first": at, "n": 1, "doc": doc})
            found.append(runs)
        ids = [pa.array([row[k] for row in shard], pa.int64()) for k in range(2)]
        return pa.RecordBatch.from_arrays([*ids, pa.array(found, kind)], [*_PASSAGE, "runs"])

    def read_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, size = [], 0
        for batch in batches:
            for anchor, content, doc, words in zip(*(batch.column(k).to_pylist() for k in range(4)), strict=True):
                if size >= SHARD_WORDS and shard[-1][0] != anchor:
                    yield read(shard)
                    shard, size = [], 0
                shard.append((anchor, content, doc, np.frombuffer(words, np.int64).tolist()))
                size += len(shard[-1][3])
        if shard:
            yield read(shard)

    return pieces.mapInArrow(read_all, "anchor long, content long, runs array<struct<first: int, n: int, doc: long>>")


def repeated_words(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """``doc_id``, ``text_id`` and the ``spans`` of words (start, end) that go, for documents that lose any.

    ``docs`` holds ``doc_id``, ``text_id`` (a hash of the text) and ``text``.
    """
    docs = docs.where("doc_id is not null and text is not null")
    rows = stage_table(_passage_rows(docs, window, anchor), "passages")

    def distinct(rows: DataFrame) -> DataFrame:
        earliest = F.min(F.struct(*_KEY, "start", "size")).alias("at")
        return rows.groupBy(*_PASSAGE).agg(earliest, F.max("doc_id").alias("last"), F.count("*").alias("uses"))

    contents = stage_table(distinct(rows), "distinct_passages")
    anchors = contents.groupBy("anchor").agg(F.min("at.doc_id").alias("low"), F.max("last").alias("high"), F.count("*").alias("n"), F.sum("uses").alias("anchor_uses"))
    anchors = stage_table(anchors.where("low < high").select("anchor", "n", "anchor_uses"), "shared_anchors")
    given_up = anchors.where(F.col("n") > MOST_PASSAGES)
    if not given_up.isEmpty():
        edges = stage_table(look_up(rows, given_up, ["anchor"], "anchor_uses").select(*_KEY, "start", "size"), "edges")
        singles = stage_table(_single_windows(_marked(docs, edges), window), "single_windows")
        repeated = stage_table(distinct(singles).where("at.doc_id < last"), "repeated_windows")
        rows = rows.unionByName(singles)
        contents = contents.join(anchors.where(F.col("n") <= MOST_PASSAGES).select("anchor"), "anchor", "left_semi").unionByName(repeated)
    else:
        contents = contents.join(anchors.select("anchor"), "anchor", "left_semi")
    contents = stage_table(contents, "reference")

    pieces = stage_table(_passage_words(_marked(docs, contents.select("at.*", *_PASSAGE)), window), "reference_words")
    n_words = pieces.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_words // (8 * 10 * SHARD_WORDS))
    known = stage_table(_read_shards(pieces.repartition(tasks, "anchor").sortWithinPartitions("anchor"), window), "read")
    known = stage_table(known.join(contents.select(*_PASSAGE, "uses"), _PASSAGE), "known")

    earlier = F.filter("runs", lambda r: r["doc"] < F.col("doc_id"))
    spans = F.transform(earlier, lambda r: F.struct((F.col("start") + r["first"]).alias("start"), (F.col("start") + r["first"] + r["n"] + window - 1).alias("end")))
    found = look_up(rows, known, _PASSAGE, "uses").select(*_KEY, spans.alias("spans")).where(F.size("spans") > 0)
    return found.groupBy(*_KEY).agg(F.flatten(F.collect_list("spans")).alias("spans"))


def remove_repeated_runs(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """Per document ``n_words``, ``n_removed`` and ``kept``, its other words joined by single spaces.

    Words lie between white space and are compared as they are.  Null texts have no
    words.  Rows without an id lose nothing and cost others nothing; rows that
    repeat an id don't count as earlier than each other.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_id"), "text")
    marked = docs.join(repeated_words(docs, window, anchor).hint("merge"), _KEY, "left").select("doc_id", "text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(1)):
                starts, ends, words = find_words(data, offsets, NOT_SPACE)
                rows = []
                for k in range(end - first):
                    own = slice(words[k], words[k + 1])
                    keep = np.ones(words[k + 1] - words[k], bool)
                    for a, b in merge_spans((s["start"], s["end"]) for s in batch.column(2)[first + k].as_py() or ()):
                        keep[a:b] = False
                    text, base = data[offsets[k] : offsets[k + 1]].tobytes(), offsets[k]
                    kept = b" ".join(text[a:b] for a, b in zip((starts[own][keep] - base).tolist(), (ends[own][keep] - base).tolist(), strict=True))
                    rows.append((len(keep), int(len(keep) - keep.sum()), kept.decode()))
                columns = zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.string()), strict=True)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), *(pa.array(c, t) for c, t in columns)], ["doc_id", "n_words", "n_removed", "kept"])

    return marked.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def document_repeated_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each document keeps once runs of 50 words that an earlier one has are gone."""
    found = remove_repeated_runs(spark.read.parquet(table_path(source_dir, "documents")))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
