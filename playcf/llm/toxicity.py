"""Toxicity scoring by a chain of linear classifiers.

Categories are predicted one after another.  Each has a logistic model over the
words of a text and their beginnings (which catch compounds), and the
probabilities of the categories before it.  Those probabilities come from models
that didn't see the document in training (out-of-fold), so a later model learns
how far to trust them on new texts.  Training takes a bounded, random sample of
the labelled documents; every document is scored on its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playcf.llm.text import ALPHANUMERIC, ASCII_LOWER, find_words, hash_words, text_blocks
from playcf.session import table_path

#: Labelled documents that training takes, on average.
SAMPLE = 8000
BUCKET_BITS, FOLDS, EPOCHS = 18, 5, 4
BEGINNINGS = (5, 9)
Features = tuple[np.ndarray, np.ndarray]


def word_features(column: pa.Array) -> Iterator[Features]:
    """Hashed words and word beginnings of each text, weighted by the log of their counts."""
    for _, _, data, offsets in text_blocks(column):
        data = ASCII_LOWER[data]
        starts, ends, first = find_words(data, offsets, ALPHANUMERIC)
        kinds = [hash_words(data, starts, ends)]
        for k, n in enumerate(BEGINNINGS):
            kinds.append(hash_words(data, starts, np.minimum(ends, starts + n)) + np.uint64(1 + k << 62))
        codes = (np.stack(kinds, axis=1) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
        for a, b in zip(first[:-1], first[1:], strict=True):
            buckets, counts = np.unique(codes[a:b], return_counts=True)
            yield buckets, np.log1p(counts).astype(np.float32)


@dataclass
class Link:
    """One category's model: a weight per bucket, per earlier category, and a bias."""

    words: np.ndarray
    earlier: np.ndarray
    bias: float = 0.0
    threshold: float = 0.5

    def probability(self, features: Features, before: np.ndarray) -> float:
        buckets, values = features
        score = self.words[buckets] @ values + self.earlier @ before + self.bias
        return float(1 / (1 + np.exp(-np.clip(score, -30, 30))))


def _fit(rows: Sequence[Features], before: np.ndarray, target: np.ndarray, chosen: np.ndarray) -> Link:
    """Logistic regression by stochastic gradient steps, each weight with its own rate."""
    link = Link(np.zeros(1 << BUCKET_BITS, np.float32), np.zeros(before.shape[1]))
    seen = np.full(1 << BUCKET_BITS, 1.0, np.float32)
    random = np.random.default_rng(3)
    for epoch in range(EPOCHS):
        for i in random.permutation(chosen):
            buckets, values = rows[i]
            error = link.probability(rows[i], before[i]) - target[i]
            slope = error * values
            seen[buckets] += slope * slope
            link.words[buckets] -= 0.1 * slope / np.sqrt(seen[buckets])
            link.earlier -= 0.02 / (1 + epoch) * error * before[i]
            link.bias -= 0.02 / (1 + epoch) * error
    return link


def _best_threshold(probability: np.ndarray, target: np.ndarray) -> float:
    """The threshold with the best balance of precision and recall (F1)."""
    order = np.argsort(-probability)
    hits = np.cumsum(target[order])
    if not len(hits) or not hits[-1]:
        return 1.0
    best = int(np.argmax(2 * hits / (np.arange(1, len(hits) + 1) + hits[-1])))
    after = probability[order[min(best + 1, len(order) - 1)]]
    return float((probability[order[best]] + after) / 2)


def train_chain(rows: Sequence[Features], targets: np.ndarray) -> list[Link]:
    """A link per column of ``targets``; NaN marks a missing label."""
    before, chain = np.zeros((len(rows), 0)), []
    fold = np.random.default_rng(5).integers(0, FOLDS, len(rows))
    for target in targets.T:
        labelled = ~np.isnan(target)
        apart = np.zeros(len(rows))
        for k in range(FOLDS):
            part = _fit(rows, before, target, np.flatnonzero(labelled & (fold != k)))
            for i in np.flatnonzero(fold == k):
                apart[i] = part.probability(rows[i], before[i])
        link = _fit(rows, before, target, np.flatnonzero(labelled))
        link.threshold = _best_threshold(apart[labelled], target[labelled])
        chain.append(link)
        before = np.column_stack([before, apart])
    return chain


def train(docs: DataFrame, labels: DataFrame, categories: Sequence[str], sample: int = SAMPLE) -> list[Link]:
    """The chain for ``categories``, columns of 0 and 1 (or null) in ``labels``, in this order."""
    share = min(1.0, sample / max(1, labels.count()))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003 < share)

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(word_features(batch.column(0)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[0] for f in found], pa.list_(pa.int32())), pa.array([f[1] for f in found], pa.list_(pa.float32())), *batch.columns[1:]],
                ["buckets", "weights", *categories],
            )

    typed = docs.select("doc_id", "text").join(drawn, "doc_id").select("text", *(F.col(c).cast("double").alias(c) for c in categories))
    rows = typed.mapInArrow(make, "buckets array<int>, weights array<float>, " + ", ".join(f"`{c}` double" for c in categories)).toArrow()
    features = [(b.values.to_numpy(), w.values.to_numpy()) for b, w in zip(rows["buckets"], rows["weights"], strict=True)]
    targets = np.column_stack([np.array(rows[c].to_pylist(), float) for c in categories])
    return train_chain(features, targets)


def score_toxicity(docs: DataFrame, chain: list[Link], categories: Sequence[str]) -> DataFrame:
    """Per document the probability of each category (``p_<name>``) and whether it reaches the threshold.

    Texts without words, null ones included, have a probability of 0 and reach no threshold.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros((batch.num_rows, len(categories)))
            for i, features in enumerate(word_features(batch.column(1))):
                for k, link in enumerate(shared.value if len(features[0]) else ()):
                    found[i, k] = link.probability(features, found[i, :k])
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found.T)], ["doc_id", *(f"p_{c}" for c in categories)])

    kinds = ", ".join(["doc_id long", *(f"`p_{c}` double" for c in categories)])
    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, kinds)
    return found.withColumns({c: (F.col(f"p_{c}") > 0) & (F.col(f"p_{c}") >= link.threshold) for c, link in zip(categories, chain, strict=True)})


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores all documents for low quality first, then for toxicity given that."""
    docs, labels = (spark.read.parquet(table_path(source_dir, t)) for t in ("documents", "labels"))
    labels = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    categories = ["low_quality", "toxic"]
    return score_toxicity(docs, train(docs, labels, categories), categories)
