"""Benchmark decontamination with a generalised suffix automaton of the test items.

The automaton accepts every run of words of every item.  Reading a document word
by word, it knows the longest run that ends at each word and also stands in an
item.  A word is hit if it lies in an occurrence of a window: ``WINDOW``
consecutive words of an item, or all words of a shorter one.

Words that no item has end every match, so stretches of them are skipped in bulk;
only stretches of item words that are long enough to hold a window are read.
The automaton is sent to every task, so the items' size is checked: benchmarks
of more than ``MOST_ITEM_WORDS`` words are refused.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playcf.llm.text import ALPHANUMERIC, ASCII_LOWER, find_words, hash_words, text_blocks
from playcf.session import table_path

WINDOW = 10
MOST_ITEM_WORDS = 2_000_000


class ItemAutomaton:
    """Suffix automaton over word ids of several items, with the items that each state occurs in."""

    def __init__(self, items: Iterable[tuple[str, list[int]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: list[set[str]] = [set()]
        self.shortest = window
        whole: dict[int, set[str]] = {}
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            last = 0
            for w in words:
                last = self._extend(last, w)
        for name, words in items:
            state = 0
            for w in words:
                state = self.next[state][w]
                up = state
                while up > 0 and name not in self.items[up]:
                    self.items[up].add(name)
                    up = self.link[up]
            if len(words) < window:
                whole.setdefault(state, set()).add((name, len(words)))
                self.shortest = min(self.shortest, len(words))
        #: By state, (length, item) of the short items that end in any run ending there.
        self.whole = whole

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        self.items.append(set())
        return len(self.next) - 1

    def _split(self, at: int, word: int, to: int) -> int:
        """Parts the runs that fit behind ``at`` from the longer ones of state ``to``."""
        if self.length[to] == self.length[at] + 1:
            return to
        part = self._state(self.length[at] + 1, self.link[to], dict(self.next[to]))
        self.link[to] = part
        while at >= 0 and self.next[at].get(word) == to:
            self.next[at][word] = part
            at = self.link[at]
        return part

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new, at = self._state(self.length[last] + 1, 0, {}), last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            self.link[new] = self._split(at, word, self.next[at][word])
        return new

    def hits(self, words: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """(first word, end, items) of every window that occurs; windows may overlap."""
        state = length = 0
        for i, w in enumerate(words):
            while state and w not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if w in self.next[state]:
                state, length = self.next[state][w], length + 1
            up = state
            if length >= self.window:
                while self.length[self.link[up]] >= self.window:
                    up = self.link[up]
                yield i + 1 - self.window, i + 1, self.items[up]
            if self.whole:
                up = state
                while up > 0:
                    for name, n in self.whole.get(up, ()):
                        if n <= length:
                            yield i + 1 - n, i + 1, {name}
                    up = self.link[up]


class ItemMatcher:
    """The automaton with the hashes of its words, to read whole batches of texts."""

    def __init__(self, items: list[tuple[str, str | None]], window: int = WINDOW):
        column = pa.array([text for _, text in items], pa.string())
        hashed = [h for _, _, h in _hashed_texts(column)]
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashed]))
        numbered = [np.searchsorted(self.vocabulary, h).tolist() for h in hashed]
        self.automaton = ItemAutomaton(zip((name for name, _ in items), numbered, strict=True), window)
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.vocabulary >> np.uint64(44)] = True

    def find(self, words: np.ndarray) -> list[tuple[int, int, set[str]]]:
        """The windows that occur in a text of hashed words."""
        if len(words) < self.automaton.shortest or not len(self.vocabulary):
            return []
        known = self.seen[words >> np.uint64(44)]
        edges = np.flatnonzero(np.diff(known, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        long = ends - starts >= self.automaton.shortest
        found = []
        for start, end in zip(starts[long].tolist(), ends[long].tolist(), strict=True):
            run = words[start:end]
            ids = np.minimum(np.searchsorted(self.vocabulary, run), len(self.vocabulary) - 1)
            ids = np.where(self.vocabulary[ids] == run, ids, -1).tolist()
            found += [(start + a, start + b, names) for a, b, names in self.automaton.hits(ids)]
        return found


def _hashed_texts(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Byte starts, byte ends and hashes of the words of each text."""
    for _, _, data, offsets in text_blocks(column):
        data = ASCII_LOWER[data]
        starts, ends, first = find_words(data, offsets, ALPHANUMERIC)
        hashes = hash_words(data, starts, ends)
        for k in range(len(offsets) - 1):
            own = slice(first[k], first[k + 1])
            yield starts[own] - offsets[k], ends[own] - offsets[k], hashes[own]


def load_matcher(items: DataFrame, window: int = WINDOW) -> ItemMatcher:
    """The matcher of a benchmark table (``item_id``, ``text``), once its size is known to be small."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > 8 * MOST_ITEM_WORDS:
        raise ValueError(f"the benchmark has {size} bytes; split it into tables of {8 * MOST_ITEM_WORDS} at most")
    rows = items.select(F.col("item_id").cast("string"), "text").collect()
    return ItemMatcher([(r[0] or "", r[1]) for r in rows], window)


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: words, words hit, items found with the hash of their sorted ids, and ``contaminated``.

    Null and empty texts have no words; equal documents have equal results.
    """
    matcher = docs.sparkSession.sparkContext.broadcast(load_matcher(items, window))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for _, _, words in _hashed_texts(batch.column(1)):
                found = matcher.value.find(words)
                names = sorted(set().union(*(n for _, _, n in found)))
                rows.append((len(words), covered(found), len(names), hashlib.sha256(",".join(names).encode()).hexdigest()))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["doc_id", "n_words", "n_hit", "n_items", "items_sha256"])

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        match, "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string"
    )
    return found.withColumn("contaminated", F.col("n_hit") > 0)


def merge_spans(found: Iterable[tuple]) -> list[tuple[int, int]]:
    """Spans in order, those that overlap or touch made one."""
    merged: list[tuple[int, int]] = []
    for start, end, *_ in sorted(f[:2] for f in found):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def covered(found: Iterable[tuple]) -> int:
    return sum(end - start for start, end in merge_spans(found))


def remove_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, most_covered: float = 0.5) -> DataFrame:
    """The documents without the passages they share with test items.

    Documents of which more than ``most_covered`` of the words are hit go whole.
    Other columns stay; ``n_chars``, if there, follows the text.  Texts without
    hits, null ones included, stay as they are.
    """
    matcher = docs.sparkSession.sparkContext.broadcast(load_matcher(items, window))

    @F.arrow_udf("struct<keep: boolean, text: string>")
    def clean(texts: pa.Array) -> pa.Array:
        keep, changed = np.ones(len(texts), bool), [None] * len(texts)
        for k, (starts, ends, words) in enumerate(_hashed_texts(texts)):
            if spans := merge_spans(matcher.value.find(words)):
                keep[k] = sum(b - a for a, b in spans) <= most_covered * len(words)
                text, rest, last = texts[k].as_py().encode(), [], 0
                for a, b in spans:
                    rest.append(text[last : starts[a]])
                    last = ends[b - 1]
                changed[k] = b"".join([*rest, text[last:]]).decode()
        return pa.StructArray.from_arrays([pa.array(keep), pa.array(changed, pa.string())], ["keep", "text"])

    # Only texts go to Python, and only changed ones come back.  Marked as not
    # deterministic so that Spark doesn't match once for the filter and once for the text.
    found = docs.select(F.struct("*").alias("doc"), clean.asNondeterministic()("text").alias("found")).where("found.keep")
    cleaned = {"text": F.coalesce("found.text", "doc.text")}
    if "n_chars" in docs.columns:
        cleaned["n_chars"] = F.length(cleaned["text"]).cast(docs.schema["n_chars"].dataType)
    return found.select(*(cleaned.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and of how many."""
    docs, items = (spark.read.parquet(table_path(source_dir, t)) for t in ("documents", "benchmark"))
    return find_contamination(docs, items)
