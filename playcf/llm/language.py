"""Language identification by averaged subword embeddings and a linear softmax.

Every 3 and 4 bytes in a row, with all but letters as blanks, have an embedding
in a hashed table.  A text is the average of its subwords; a linear layer turns
that into one score per language.  The model is trained by stochastic gradient
descent on a bounded sample of labelled documents.  Part of the sample sets the
temperature that makes the scores probabilities, and the score below which a
prediction is rejected.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playcf.llm.text import ASCII_LOWER, BLOCK_BYTES, text_blocks
from playcf.session import table_path

#: Labelled documents of each language that training takes at most, on average.
SAMPLE_A_LANGUAGE = 1500
BUCKET_BITS, WIDTH = 14, 16
#: Share of rightly labelled documents that rejection may cost.
MOST_REJECTED = 0.001
UNKNOWN = "und"

_LETTERS = ASCII_LOWER.copy()
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 32


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  #: per subword bucket, its share of each language's score
    bias: np.ndarray
    temperature: float
    threshold: float

    def predict(self, column: pa.Array) -> tuple[list[str], list[float]]:
        """The language and probability of each text; ``und`` at 0 for texts without letters and null."""
        names, scores = [], []
        for first, _, data, offsets in text_blocks(column):
            data = _LETTERS[data]
            plain = np.concatenate([[0], np.cumsum((data != 32) & (data < 128))])[offsets]
            for k in range(len(offsets) - 1):
                text = data[offsets[k] : offsets[k + 1]]
                if not self.languages or plain[k] == plain[k + 1] and not any(c.isalpha() for c in column[first + k].as_py() or ""):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                total, n = np.zeros(len(self.languages)), 0
                for ids in subwords(text):
                    total += self.weights[ids].sum(axis=0)
                    n += len(ids)
                p = _softmax((total / max(n, 1) + self.bias) / self.temperature)
                names.append(self.languages[int(p.argmax())])
                scores.append(float(p.max()))
        return names, scores


def subwords(text: np.ndarray) -> Iterator[np.ndarray]:
    """Buckets of all runs of 3 and 4 bytes, for a block of a long text at a time."""
    for start in range(0, len(text), BLOCK_BYTES):
        part = text[start : start + BLOCK_BYTES + 3].astype(np.uint32)
        if len(part) > 2:
            three = part[:-2] | part[1:-1] << np.uint32(8) | part[2:] << np.uint32(16)
            yield (three * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
            yield ((three[:-1] | part[3:] << np.uint32(24)) * np.uint32(0x85EBCA77)) >> np.uint32(32 - BUCKET_BITS)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def subword_shares(docs: DataFrame) -> DataFrame:
    """``lang``, an ``order`` of the documents and, per document, its subword buckets with their shares."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, shares = [], []
            for _, _, data, offsets in text_blocks(batch.column(1)):
                data = _LETTERS[data]
                for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                    n = sum((np.bincount(ids, minlength=1 << BUCKET_BITS) for ids in subwords(data[a:b])), np.zeros(1 << BUCKET_BITS))
                    buckets.append(np.flatnonzero(n).astype(np.int32))
                    shares.append((n[buckets[-1]] / max(n.sum(), 1)).astype(np.float32))
            arrays = [batch.column(0), batch.column(2), pa.array(buckets, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))]
            yield pa.RecordBatch.from_arrays(arrays, ["lang", "order", "buckets", "shares"])

    order = F.xxhash64("doc_id", "text").alias("order")
    return docs.select("lang", "text", order).mapInArrow(count, "lang string, order long, buckets array<int>, shares array<float>")


def train(labelled: DataFrame, a_language: int = SAMPLE_A_LANGUAGE, epochs: int = 12, rate: float = 60.0) -> LanguageModel:
    """Fits the model on a sample of ``a_language`` documents per language, drawn by ``doc_id``.

    The sample is bounded and goes to one task; only the model comes back.
    """
    counts = {r[0]: r[1] for r in labelled.where("lang is not null").groupBy("lang").count().collect()}
    languages = sorted(counts)
    share = F.lit(0.0)
    for name in languages:
        share = F.when(F.col("lang") == name, min(1.0, a_language / counts[name])).otherwise(share)
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003 < share
    sample = subword_shares(labelled.where(F.col("lang").isNotNull() & drawn))

    def fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            model = fit(pa.Table.from_batches(batches), languages, epochs, rate)
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    fitted = sample.repartition(1).sortWithinPartitions("order", "lang").mapInArrow(fit_sample, "model binary").first()
    return pickle.loads(fitted.model) if fitted else LanguageModel([], np.zeros((1 << BUCKET_BITS, 0)), np.zeros(0), 1.0, 0.0)


def fit(rows: pa.Table, languages: list[str], epochs: int, rate: float) -> LanguageModel:
    """Stochastic gradient descent over the subword shares of labelled documents; there is one at least.

    A fifth of them is held out to calibrate scores.  With fewer than five, nothing is rejected for its score.
    """
    target = np.array([languages.index(x) for x in rows["lang"].to_pylist()])
    buckets = [x.values.to_numpy() for x in rows["buckets"]]
    shares = [x.values.to_numpy() for x in rows["shares"]]

    random = np.random.default_rng(1)
    order = random.permutation(len(target))
    held, fitted = np.split(order, [len(order) // 5])
    table = random.normal(0, 1 / WIDTH, (1 << BUCKET_BITS, WIDTH)).astype(np.float32)
    layer, bias = random.normal(0, 1 / WIDTH, (WIDTH, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)

    def dense(rows: np.ndarray) -> np.ndarray:
        x = np.zeros((len(rows), 1 << BUCKET_BITS), np.float32)
        for i, k in enumerate(rows):
            x[i, buckets[k]] = shares[k]
        return x

    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for batch in np.array_split(random.permutation(fitted), max(1, len(fitted) // 64)):
            x = dense(batch)
            mean = x @ table
            error = _softmax(mean @ layer + bias)
            error[np.arange(len(batch)), target[batch]] -= 1
            error /= max(len(batch), 1)
            back = error @ layer.T
            layer -= 0.02 * step * mean.T @ error
            bias -= 0.002 * step * error.sum(axis=0)
            table -= step * x.T @ back
    weights = (table @ layer).astype(np.float32)
    if not len(held):
        return LanguageModel(languages, weights, bias, 1.0, 0.0)
    logits = np.concatenate([dense(part) @ table @ layer + bias for part in np.array_split(held, len(held) // 256 + 1)])
    right = np.arange(len(held)), target[held]
    temperature = min(np.geomspace(0.05, 20, 60), key=lambda t: -np.log(_softmax(logits / t)[right] + 1e-12).mean())
    threshold = min(0.5, float(np.quantile(_softmax(logits / temperature)[right], MOST_REJECTED)))
    return LanguageModel(languages, weights, bias, float(temperature), threshold)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``rejected`` of every document, from its whole text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = shared.value.predict(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
    return found.withColumn("rejected", (F.col("lang_pred") == UNKNOWN) | (F.col("score") < model.threshold))


def drop_unknown_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose language the model is sure of; a missing ``lang`` is filled in.

    Only texts go to Python, and only a language comes back.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def sure_language(texts: pa.Array) -> pa.Array:
        names, scores = shared.value.predict(texts)
        return pa.array([n if n != UNKNOWN and s >= shared.value.threshold else None for n, s in zip(names, scores, strict=True)], pa.string())

    # Marked as not deterministic so that Spark doesn't predict once for the filter and once for the column.
    found = docs.select(F.struct("*").alias("doc"), sure_language.asNondeterministic()("text").alias("found")).where("found is not null")
    filled = F.coalesce("doc.lang", F.col("found").cast(docs.schema["lang"].dataType)).alias("lang")
    return found.select(*(filled if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns))


def in_holdout(doc_id: Column) -> Column:
    """A quarter of the documents, by id, that training never sees."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document, and whether it was held out of training."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    found = identify(docs, train(docs.where(~in_holdout(F.col("doc_id")))))
    return found.select("doc_id", in_holdout(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")
