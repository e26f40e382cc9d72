"""Repeated runs of words against a search of all windows."""

import random

import numpy as np
import pytest

from playcf.llm import lookup, repeated_runs

SCHEMA = "doc_id long, text string, spans string"


def brute_force(docs, window):
    """(words, words removed, kept text) by id; ids may repeat."""
    first = {}
    split = [(i, "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in t or "").split(" ")) for i, t in docs]
    split = [(i, [w for w in words if w]) for i, words in split]
    for i, words in split:
        for k in range(len(words) - window + 1):
            if i is not None:
                key = tuple(words[k : k + window])
                first[key] = min(i, first.get(key, i))
    found = []
    for i, words in split:
        gone = set()
        for k in range(len(words) - window + 1):
            if i is not None and first[tuple(words[k : k + window])] < i:
                gone.update(range(k, k + window))
        found.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return found


def prose(rng, n, words=300):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs():
    """Made-up texts: copies, edited copies, a passage in many of them, few distinct words, and odd ones."""
    rng = random.Random(4)
    base, shared = prose(rng, 150), prose(rng, 14)
    texts = [base, base, base.replace(" w7 ", " x "), base[:300], "", None, "one", " \t\n", base.upper()]
    texts += [f"{prose(rng, 20)} {shared}\n{prose(rng, 20)}" for _ in range(40)]
    texts += [prose(rng, 60, words=2) for _ in range(5)] + ["ha " * 50, "ha\tha " * 30, f"é ü {base}  é", prose(rng, 5000)]
    order = rng.sample(range(100, 400), len(texts))
    return [*zip(order, texts, strict=True), (100, base), (100, base), (100, "w1 " + base), (None, base), (None, None)]


def found(spark, docs, window, anchor):
    table = spark.createDataFrame([(*d, "x") for d in docs], SCHEMA).repartition(3)
    return sorted(map(tuple, repeated_runs.remove_repeated_runs(table, window, anchor).collect()), key=str)


@pytest.mark.parametrize("window,anchor", [(10, 3), (12, 12), (5, 1)])
def test_equal_to_comparing_all_windows(spark, docs, window, anchor):
    assert found(spark, docs, window, anchor) == sorted(brute_force(docs, window), key=str)


def test_common_passages_and_small_shards(spark, docs, monkeypatch):
    monkeypatch.setattr(repeated_runs, "MOST_PASSAGES", 3)
    monkeypatch.setattr(repeated_runs, "SHARD_WORDS", 100)
    monkeypatch.setattr(lookup, "MOST_FREQUENT", 20)
    assert found(spark, docs, 10, 3) == sorted(brute_force(docs, 10), key=str)


def test_long_texts_have_the_same_anchors(monkeypatch):
    words = np.random.default_rng(2).integers(0, 40, 3000).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    def by_window():
        starts, sizes, anchors, _ = repeated_runs.passages(words, 10, 3)
        assert starts[0] == 0 and (starts + sizes == np.append(starts[1:], len(words) - 9)).all()
        return np.repeat(anchors, sizes).tolist()

    whole = by_window()
    monkeypatch.setattr(repeated_runs, "PIECE", 64)
    assert by_window() == whole


def test_empty_table(spark):
    assert found(spark, [], 50, 12) == []
