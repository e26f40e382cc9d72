"""Vector codes against a plain version that compares every part with every entry."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from playcf.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def brute_force(vectors, parts, entries, rounds):
    """Codes, errors and codebooks by the definition, in Python's whole numbers; keys are ids."""
    whole = {i: [math.floor(x * 4096) for x in v] for i, v in sorted(vectors.items())}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [tuple(v[p * width : (p + 1) * width]) for p in range(parts)] for i, v in whole.items()}
    books = [[v[p] for v in list(cut.values())[:entries]] for p in range(parts)]

    def nearest(point, book):
        return min((sum((a - b) ** 2 for a, b in zip(point, e, strict=True)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            own = {}
            for v in cut.values():
                own.setdefault(nearest(v[p], book)[1], []).append(v[p])
            books[p] = [tuple(sum(c) // len(own[k]) for c in zip(*own[k], strict=True)) if k in own else e for k, e in enumerate(book)]
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: (bytes(k for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors: three clusters, repeated ones, zeros, and some outside the usual range."""
    rng = random.Random(3)
    made = {i: [rng.gauss(0.2 * (i % 3), 0.1) for _ in range(8)] for i in range(5, 120)}
    made |= {120: [0.0] * 8, 121: [0.0] * 8, 122: made[7], 123: [-3.5] * 8, 124: [9.0, -9.0] * 4}
    return {i: np.array(v, np.float32).tolist() for i, v in made.items()}


@pytest.mark.parametrize("parts,entries", [(4, 5), (2, 16), (8, 3)])
def test_equal_to_comparing_all_entries(spark, vectors, parts, entries):
    table = spark.createDataFrame([(i, v, i % 2, "x") for i, v in vectors.items()], SCHEMA).repartition(3)
    books = vector_codes.fit_codebooks(table, parts, entries, rounds=4)
    codes, expected = brute_force(vectors, parts, entries, rounds=4)
    assert [[tuple(e) for e in book] for book in books.tolist()] == expected
    found = vector_codes.encode(table, books)
    assert found.columns == ["vec_id", "label", "code", "error"]
    assert {r.vec_id: (bytes(r.code), r.error) for r in found.collect()} == codes


def test_the_grid_leaves_entries_out(vectors):
    points = vector_codes.whole_parts(pa.array(list(vectors.values()), pa.list_(pa.float32())), 8)[:, 0]
    memo = vector_codes.GridMemo(np.array([[0], [40_000], [900]]))
    assert 0 < memo.candidates(points).mean() < 0.7
    assert len(memo.cells) < len(points)


def test_unusable_vectors_are_left_out(spark):
    bad = [None, [1.0, None], [1.0, float("nan")], [float("inf"), 1.0], [1.0, float("-inf")]]
    table = spark.createDataFrame([(i, v, None, None) for i, v in enumerate([*bad, [1.0, 2.0]])], SCHEMA)
    assert [r.vec_id for r in vector_codes.finite_vectors(table).collect()] == [5]


def test_empty_table_and_uneven_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    books = vector_codes.fit_codebooks(empty)
    assert books.size == 0 and vector_codes.encode(empty, books).count() == 0
    with pytest.raises(ValueError, match="common length"):
        vector_codes.fit_codebooks(spark.createDataFrame([(1, [1.0] * 8, 1, ""), (2, [1.0] * 16, 1, "")], SCHEMA))


def test_errors_are_summed_by_label(spark, vectors, work_dir):
    labels = {i: None if i % 3 == 0 else i % 3 for i in vectors}
    wide = {i: v * 2 for i, v in vectors.items()}
    spark.createDataFrame([(i, v, labels[i], "x") for i, v in wide.items()], SCHEMA).write.parquet(f"{work_dir}/embeddings.parquet")
    found = {r.vec_id: r for r in vector_codes.compressed_vectors(spark, work_dir).collect()}
    codes, _ = brute_force(wide, 8, 16, 6)
    assert {i: (bytes.fromhex(r.code), r.error) for i, r in found.items()} == codes
    for i, r in found.items():
        assert r.label_error == sum(e for k, (_, e) in codes.items() if labels[k] == labels[i])
    assert len({r.codebooks_sha256 for r in found.values()}) == 1
