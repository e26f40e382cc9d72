"""Keys that no pattern catches.  All keys, addresses and numbers here are made up for the test."""

import random
import string

import pytest

from playcf.llm import secret_scan


def test_network_finds_keys_without_names(spark):
    draw = random.Random(3)
    some = lambda letters, n: "".join(draw.choices(letters, k=n))
    prose = lambda: " ".join(some("etaoinshr", draw.randint(2, 9)) for _ in range(12))
    named = [f'{prose()} token = "{some("0123456789abcdef", 40)}" {prose()}' for _ in range(150)]
    clean = [
        f"{prose()} {form()} {prose()}" for _ in range(150)
        for form in (
            lambda: some(string.digits, 16), lambda: some("etaoinshr", 18).capitalize(),
            lambda: f"{some('etaoin', 6)}.{some(string.digits, 2)}@mail1.example.com",
        )
    ]
    bare = [f"{prose()} {some(string.ascii_letters + string.digits, draw.choice((20, 24, 32)))} {prose()}" for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(named + clean + bare)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in secret_scan.find_secrets(docs).collect()}
    flagged = {i for i, spans in found.items() if "model" in spans}
    first = len(named) + len(clean)
    assert len([i for i in flagged if i >= first]) >= 0.85 * len(bare)
    assert len([i for i in flagged if i < first]) <= 0.01 * first
    assert all("assign" in found[i] for i in range(len(named)))


def test_network_learns_from_examples_of_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(secret_scan, "SHARE", 200)
    test_network_finds_keys_without_names(spark)


@pytest.mark.parametrize(
    ("before", "run", "after", "harmless"),
    [
        (b"call ", b"4443578346646849", b"", True), (b"", b"Ersteinberschsch", b"", True), (b"see https://", b"a1b2.example.com/x9Zq", b"", True),
        (b"mail ", b"first.last.a1b2c3", b"@mail1", True), (b"", b"chapter-four/part-12", b"", True),
        (b"key ", b"q8Zt41LmX0vB7nRw2c", b"", False), (b"", b"b44e15e09fd311c3cf31", b"", False),
    ],
)
def test_harmless_forms(before, run, after, harmless):
    assert secret_scan.is_harmless(before, run, after) == harmless
