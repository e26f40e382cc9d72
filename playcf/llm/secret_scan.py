"""Finding secrets in texts: known patterns, and a character network for the rest.

Assignments to names like ``password``, access keys and long hexadecimal strings
are found by pattern.  All other long runs of key characters are candidates.  A small
convolutional network reads each candidate with its surroundings.

It is to find what the patterns miss, so its labelled examples are the pattern
findings without what gave them away: names like ``password`` are cut out, and each
value is also spelled in alphabets that no pattern knows.  The other examples are
candidates that are harmless by their form: numbers, words, addresses.  All of them
are learned from: each task fits the network on its share, and the tasks' networks are
averaged after every round.  A candidate counts as a secret from the score that still
finds ``RECALL`` of the held-out labelled ones, a fifth of all.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playcf.llm.text import find_words, text_blocks
from playcf.session import stage_table, table_path

KINDS = ("assign", "access", "hex", "model")
NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
SHORTEST_VALUE, SHORTEST_ACCESS, SHORTEST_HEX, SHORTEST_CANDIDATE = 8, 16, 32, 16

_HEX, _KEY = np.zeros(256, bool), np.zeros(256, bool)
_HEX[list(b"0123456789abcdef")] = True
_KEY[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-")] = True

#: Characters of context on either side, the network's filter width and filters.
CONTEXT, WIDTH, FILTERS = 24, 5, 24
#: Bytes of a run that are learned from; candidates are judged whole.
RECALL, LONGEST_EXAMPLE = 0.99, 1000
#: Findings and harmless candidates that one task learns from, how often the tasks' networks are averaged, and passes in between.
SHARE, ROUNDS, EPOCHS = 20_000, 6, 5
#: Steps of a score in which held-out examples are counted.
STEPS = 10_000

_NAME = re.compile(rb"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]?\x20*", re.IGNORECASE)
_PLAIN = re.compile(rb"[0-9+/_.=-]+|([A-Za-z]?[a-z]+|[A-Z]+)([+/_.=-]+([A-Za-z]?[a-z]+|[A-Z]+|[0-9]{1,4}))*[+/_.=-]*")


def is_harmless(before: bytes, run: bytes, after: bytes) -> bool:
    """Whether a run is a number, made of words, or part of a mail or web address."""
    return bool(_PLAIN.fullmatch(run)) or before.endswith((b"@", b"://")) or after.startswith((b"@", b"://"))


def disguised(before: bytes, run: bytes, after: bytes) -> list[bytes]:
    """A finding as four examples without its name and quotes: as it is, in capitals, and two random strings of its length."""
    value = _NAME.sub(b"", run)
    digest = b"".join(hashlib.sha512(value + bytes([k])).digest() for k in range(len(value) // 64 + 1))
    mixed = base64.b64encode(digest)
    spelled = (value, value.upper(), mixed[: len(value)], re.sub(rb"[+/=]", b"", mixed)[: max(SHORTEST_CANDIDATE, len(value) // 2)])
    bare, rest = _NAME.sub(b"", before).rstrip(b"\"' =:"), after.lstrip(b"\"'")
    return [bare + b" " + v + rest for v in spelled]


def scan_text(text: bytes, runs: Sequence[tuple[int, int]]) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
    """Pattern findings (start, kind, end) of one text, and the candidates beside them, in bytes.

    ``runs`` are its longest runs of key characters of ``SHORTEST_CANDIDATE`` and more.
    """
    found, lower = [], text.lower()
    if any(name in lower for name in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= SHORTEST_VALUE]
    if b"AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= SHORTEST_ACCESS]
    for a, b in runs:
        found += [(a + m.start(), 2, a + m.end()) for m in re.finditer(rb"[0-9a-f]{32,}", text[a:b])]
    return sorted(found), list(runs)


def scan(docs: DataFrame) -> DataFrame:
    """Per document its pattern findings and candidates, both in code points; a null text has none.

    A candidate has its text as ``run``, what stands ``before`` and ``after`` it, and
    ``known``: whether a finding overlaps it.
    """
    finding = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])
    candidate = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("before", pa.binary()), ("run", pa.binary()), ("after", pa.binary()), ("known", pa.bool_())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            findings, candidates = [], []
            for _, _, data, offsets in text_blocks(batch.column(1)):
                starts, ends, _ = find_words(data, offsets, _KEY)
                long = ends - starts >= SHORTEST_CANDIDATE
                starts, ends = starts[long], ends[long]
                first = np.searchsorted(starts, offsets)
                for k, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
                    own = slice(first[k], first[k + 1])
                    text = data[a:b].tobytes()
                    base, rest = scan_text(text, list(zip((starts[own] - a).tolist(), (ends[own] - a).tolist(), strict=True)))
                    inner = np.concatenate([[0], np.cumsum((data[a:b] & 0xC0) == 0x80)]) if base or rest else []
                    findings.append([(s - inner[s], kind, e - inner[e]) for s, kind, e in base])
                    candidates.append([
                        (s - inner[s], e - inner[e], text[max(0, s - CONTEXT) : s], text[s:e], text[e : e + CONTEXT], any(s < y and x < e for x, _, y in base))
                        for s, e in rest
                    ])
            as_rows = lambda rows, kind: pa.array([[dict(zip(kind.names, r, strict=True)) for r in row] for row in rows], pa.list_(kind))
            yield pa.RecordBatch.from_arrays([batch.column(0), as_rows(findings, finding), as_rows(candidates, candidate)], ["doc_id", "findings", "candidates"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        read,
        "doc_id long, findings array<struct<start: long, kind: int, end: long>>,"
        " candidates array<struct<start: long, end: long, before: binary, run: binary, after: binary, known: boolean>>",
    )


@dataclass
class CharacterNetwork:
    """One convolution over characters, the strongest response of each filter, and a logistic layer."""

    filters: np.ndarray  #: (width, character, filter)
    shift: np.ndarray
    layer: np.ndarray
    bias: float = 0.0
    threshold: float = 0.5
    #: Of the held-out examples that reach the threshold, the share that are secrets.
    precision: float = 0.0

    @staticmethod
    def matrix(contexts: Sequence[bytes]) -> np.ndarray:
        """The characters of each context as a row, between blanks."""
        rows = np.zeros((len(contexts), max(map(len, contexts), default=0) + 2 * WIDTH), np.uint8)
        for row, text in zip(rows, contexts, strict=True):
            row[WIDTH : WIDTH + len(text)] = np.minimum(np.frombuffer(text, np.uint8), 127)
        return rows

    def responses(self, rows: np.ndarray) -> np.ndarray:
        n = rows.shape[1] - WIDTH + 1
        return sum(self.filters[j][rows[:, j : j + n]] for j in range(WIDTH)) + self.shift

    def score(self, contexts: Sequence[bytes]) -> np.ndarray:
        out = np.zeros(len(contexts))
        order = sorted(range(len(contexts)), key=lambda i: len(contexts[i]))
        for k in range(0, len(order), 64):
            part = order[k : k + 64]
            strongest = np.maximum(self.responses(self.matrix([contexts[i] for i in part])).max(axis=1), 0)
            out[part] = 1 / (1 + np.exp(-np.clip(strongest @ self.layer + self.bias, -30, 30)))
        return out


def new_network() -> CharacterNetwork:
    random = np.random.default_rng(11)
    return CharacterNetwork(random.normal(0, 0.2, (WIDTH, 128, FILTERS)), np.zeros(FILTERS), random.normal(0, 0.3, FILTERS))


def fit(net: CharacterNetwork, contexts: Sequence[bytes], secret: np.ndarray, weight: np.ndarray, epochs: int = EPOCHS, rate: float = 0.2) -> None:
    """Passes over weighted examples that move the network towards them."""
    random = np.random.default_rng(len(contexts))
    for _ in range(epochs):
        for part in np.array_split(random.permutation(len(contexts)), len(contexts) // 32 + 1):
            rows = net.matrix([contexts[i] for i in part])
            all_responses = net.responses(rows)
            where = all_responses.argmax(axis=1)
            strongest = np.take_along_axis(all_responses, where[:, None], axis=1)[:, 0]
            used = np.maximum(strongest, 0)
            error = (1 / (1 + np.exp(-np.clip(used @ net.layer + net.bias, -30, 30))) - secret[part]) * weight[part] / max(len(part), 1)
            back = np.outer(error, net.layer) * (strongest > 0)
            net.layer = net.layer - rate * used.T @ error
            net.bias -= rate * error.sum()
            net.shift = net.shift - rate * back.sum(axis=0)
            for j in range(WIDTH):
                np.add.at(net.filters[j], (np.take_along_axis(rows, where + j, axis=1), np.arange(FILTERS)), -rate * back)


def _contexts(batch: pa.RecordBatch) -> tuple[list[bytes], np.ndarray]:
    """What the network reads of each example, and whether it is a secret."""
    contexts, secret = [], []
    for before, run, after, known in zip(*(batch.column(c).to_pylist() for c in ("before", "run", "after", "known")), strict=True):
        found = disguised(before, run, after) if known else [before + run + after]
        contexts += found
        secret += [known] * len(found)
    return contexts, np.array(secret, float)


def _fit_round(examples: DataFrame, net: CharacterNetwork, weights: dict[bool, float]) -> CharacterNetwork:
    """The average of the networks that the tasks fit on their examples, starting from ``net``."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [_contexts(batch) for batch in batches if batch.num_rows]
        if parts:
            secret = np.concatenate([p[1] for p in parts])
            weight = np.where(secret > 0, weights[True], weights[False])
            own = CharacterNetwork(net.filters.copy(), net.shift, net.layer, net.bias)
            fit(own, [c for p in parts for c in p[0]], secret, weight)
            values = np.concatenate([own.filters.ravel(), own.shift, own.layer, [own.bias]])
            yield pa.RecordBatch.from_arrays([pa.array([values.tolist()]), pa.array([float(weight.sum())])], ["values", "weight"])

    fitted = examples.mapInArrow(learn, "values array<double>, weight double").select("weight", F.posexplode("values"))
    means = fitted.groupBy("pos").agg((F.sum(F.col("col") * F.col("weight")) / F.sum("weight")).alias("mean")).collect()
    values = np.array([r["mean"] for r in sorted(means)])
    if not len(values):
        return net
    filters, shift, layer, bias = np.split(values, np.cumsum([net.filters.size, FILTERS, FILTERS]))
    return CharacterNetwork(filters.reshape(net.filters.shape), shift, layer, float(bias[0]))


def _set_threshold(held: DataFrame, net: CharacterNetwork) -> None:
    """Sets the score from which candidates count as secrets, by all held-out examples."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contexts, secret = _contexts(batch)
            steps = np.floor(net.score(contexts) * STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(steps), pa.array(secret > 0)], ["step", "secret"])

    counts = np.zeros((2, STEPS + 1), np.int64)
    for step, secret, n in held.mapInArrow(score, "step long, secret boolean").groupBy("step", "secret").count().collect():
        counts[int(secret), step] = n
    if counts[1].any():
        below = np.cumsum(counts[1])
        step = int(np.searchsorted(below, (1 - RECALL) * below[-1], side="right"))
        net.threshold = step / STEPS
        net.precision = float(counts[1, step:].sum() / counts[:, step:].sum())


def train(scanned: DataFrame) -> CharacterNetwork | None:
    """The network, from all findings and all harmless candidates; None without any of either kind."""
    harmless = F.udf(is_harmless, "boolean", useArrow=False)("before", "run", "after")
    candidates = scanned.select("doc_id", F.explode("candidates").alias("c")).select("doc_id", "c.*")
    short = candidates.withColumn("run", F.substring("run", 1, LONGEST_EXAMPLE))
    draw = F.xxhash64("doc_id", "start")
    examples = short.where(F.col("known") | harmless).select("before", "run", "after", "known", draw.alias("draw"))
    examples = stage_table(examples, "examples")
    counts = {r[0]: r[1] for r in examples.groupBy("known").count().collect()}
    if len(counts) < 2:
        return None
    held = F.pmod("draw", F.lit(5)) == 0
    shares = stage_table(examples.where(~held).repartition(1 + sum(counts.values()) // SHARE, "draw"), "shares")
    weights = {known: min(counts.values()) / n for known, n in counts.items()}
    net = new_network()
    for _ in range(ROUNDS):
        net = _fit_round(shares, net, weights)
    _set_threshold(examples.where(held), net)
    return net


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per document the number of findings of each pattern, their hash, and all ``spans`` as ``kind:start:end``."""
    scanned = stage_table(scan(docs), "scanned")
    shared = docs.sparkSession.sparkContext.broadcast(train(scanned))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        as_text = lambda spans: ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))
        for batch in batches:
            findings = [[(f["start"], f["kind"], f["end"]) for f in row] for row in batch.column(1).to_pylist()]
            open_ones = [(i, c) for i, row in enumerate(batch.column(2).to_pylist()) for c in row if not c["known"]]
            added: list[list] = [[] for _ in findings]
            if net and open_ones:
                for (i, c), p in zip(open_ones, net.score([c["before"] + c["run"] + c["after"] for _, c in open_ones]), strict=True):
                    if p >= net.threshold:
                        added[i].append((c["start"], 3, c["end"]))
            counts = [pa.array([sum(f[1] == kind for f in row) for row in findings], pa.int64()) for kind in range(3)]
            digests = pa.array([hashlib.sha256(as_text(row).encode()).hexdigest() for row in findings], pa.string())
            spans = pa.array([as_text(a + b) for a, b in zip(findings, added, strict=True)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts, digests, spans], ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return scanned.mapInArrow(judge, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """The secrets in every document."""
    return find_secrets(spark.read.parquet(table_path(source_dir, "documents")))
