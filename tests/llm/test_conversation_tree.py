"""The tree of conversations against one built turn by turn in Python."""

import hashlib
import random

import pytest

from playcf.llm import conversation_tree, lookup

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def brute_force(talks):
    """Nodes by (smallest member, depth) from ``talks``: id -> list of (role, text)."""
    nodes = {}
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(conv)
    found = {}
    for path, members in nodes.items():
        below = [p for p in nodes if p[: len(path)] == path]
        inner = {p[:-1] for p in nodes if p}
        ends = sorted(c for c in members if len(talks[c]) == len(path))
        found[min(members), len(path)] = (
            min(nodes[path[:-1]]) if path else None, len(members), sum(len(p) == len(path) + 1 for p in below),
            sum(p not in inner for p in below), sum((len(nodes[p]) - 1) * len(p[-1][1]) for p in below if p),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        )
    return found


def tree(spark, talks, block=4, ids=None):
    rows = [(c, k, role, text, "x") for c, turns in talks.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    found = conversation_tree.conversation_tree(
        spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in ids or talks], "conv_id long"), block
    ).collect()
    assert len({r[:2] for r in found}) == len(found)
    return {r[:2]: tuple(r[2:]) for r in found}


@pytest.fixture(scope="module")
def talks():
    """Made-up chats of 0 to 11 turns from few words, so that beginnings repeat at all depths; some are equal."""
    rng = random.Random(5)
    made = {c: [("user" if k % 2 else "bot", rng.choice(["yes", "no", "ümm", ""])) for k in range(rng.randrange(12))] for c in range(7, 90)}
    made |= {c: [("bot", "yes")] * 9 for c in range(200, 230)}
    return made | {300: made[8] + [("bot", "more")] * 12, 301: made[8] + [("bot", "more")] * 11}


@pytest.mark.parametrize("block", [1, 3, 4])
def test_equal_to_a_tree_built_turn_by_turn(spark, talks, block, monkeypatch):
    monkeypatch.setattr(conversation_tree, "IDS_A_PIECE", 10)
    assert tree(spark, talks, block) == brute_force(talks)


def test_frequent_and_rare_parents_agree(spark, talks, monkeypatch):
    monkeypatch.setattr(lookup, "MOST_FREQUENT", 3)
    assert tree(spark, talks) == brute_force(talks)


def test_without_turns_or_conversations(spark):
    assert tree(spark, {5: [], 3: []}) == brute_force({5: [], 3: []})
    none = conversation_tree.conversation_tree(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "conv_id long"))
    assert none.columns == conversation_tree.COLUMNS and none.count() == 0


def test_null_turn_role_and_text(spark):
    turns = spark.createDataFrame([(1, 0, "a", "b", ""), (1, None, None, None, ""), (None, 1, "a", "b", ""), (2, 4, "", "", "")], SCHEMA)
    found = conversation_tree.conversation_tree(turns, turns.select("conv_id"))
    expected = brute_force({1: [("", ""), ("a", "b")], 2: [("", "")]})
    assert {r[:2]: tuple(r[2:]) for r in found.collect()} == expected
