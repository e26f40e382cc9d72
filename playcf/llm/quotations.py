"""Conversations in reply order, from messages that quote each other.

Mail and forum messages repeat what they answer in lines that begin with ``>``,
more of them for older text.  Each message is split into its own words and its
quotes by level.  Quotes are cut into sentences, which survive new line breaks,
and joined by hash with the first message of the conversation that said them.
A quote of short sentences only is joined as a whole.
The message quoted most at the outermost level is the one replied to.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playcf.session import stage_table, table_path

_MARKS = re.compile(r"(?:\s{0,3}>)+ ?")
_INTRODUCTION = re.compile(r"^.{0,200}\b(?:wrote|schrieb|escribió|a écrit)\s*:\s*$")
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+")
#: Shorter sentences ("Yes.", "Thanks!") are said by many and link only as a whole message.
SHORTEST_PASSAGE = 12


def split_quotes(text: str) -> list[tuple[int, str]]:
    """Blocks of lines of one quote level, in order; level 0 is the message's own text."""
    blocks: list[tuple[int, list[str]]] = []
    for line in text.splitlines():
        marks = _MARKS.match(line)
        level = marks[0].count(">") if marks else 0
        if level and blocks and not blocks[-1][0] and blocks[-1][1] and _INTRODUCTION.match(blocks[-1][1][-1]):
            blocks[-1][1].pop()
        if not blocks or blocks[-1][0] != level:
            blocks.append((level, []))
        blocks[-1][1].append(line[marks.end() :] if marks else line)
    return [(level, "\n".join(lines)) for level, lines in blocks if lines]


def passages(text: str) -> list[tuple[int, int]]:
    """(hash, length) of the sentences, without regard to case and white space.

    A text without a sentence of ``SHORTEST_PASSAGE`` is one passage.
    """
    sentences = [" ".join(s.lower().split()) for s in _SENTENCE_END.split(text)]
    long = [s for s in sentences if len(s) >= SHORTEST_PASSAGE] or list(filter(None, [" ".join(text.lower().split())]))
    return [(int.from_bytes(hashlib.blake2b(s.encode(), digest_size=8).digest(), "big", signed=True), len(s)) for s in long]


def parse_messages(messages: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, the ``text`` without quotes, and the passages said and quoted."""
    own_kind = pa.list_(pa.int64())
    quoted_kind = pa.list_(pa.struct([("level", pa.int32()), ("passage", pa.int64()), ("size", pa.int64())]))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, own, quoted = [], [], []
            for text in batch.column(3).to_pylist():
                blocks = split_quotes(text or "")
                said = "\n".join(t for level, t in blocks if not level).strip()
                texts.append(None if text is None else said)
                own.append([h for h, _ in passages(said)])
                quoted.append([{"level": level, "passage": h, "size": n} for level, t in blocks if level for h, n in passages(t)])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(texts, pa.string()), pa.array(own, own_kind), pa.array(quoted, quoted_kind)],
                ["conv_id", "turn", "role", "text", "own", "quoted"],
            )

    typed = messages.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), "text")
    return typed.mapInArrow(
        parse,
        "conv_id long, turn long, role string, text string, own array<long>,"
        " quoted array<struct<level: int, passage: long, size: long>>",
    )


def find_parents(parsed: DataFrame) -> DataFrame:
    """``conv_id``, ``turn`` and the earlier ``parent_turn`` that each replying message quotes.

    The first message that says a passage is its origin, so a passage that many
    repeat gives one row to join with.
    """
    said = parsed.select("conv_id", "turn", F.explode("own").alias("passage"))
    origins = said.groupBy("conv_id", "passage").agg(F.min("turn").alias("parent_turn"))
    quotes = parsed.select("conv_id", "turn", F.explode("quoted").alias("q")).select("conv_id", "turn", "q.*")
    found = quotes.join(origins, ["conv_id", "passage"]).where("parent_turn < turn")
    matched = found.groupBy("conv_id", "turn", "level", "parent_turn").agg(F.sum("size").alias("size"))
    return matched.groupBy("conv_id", "turn").agg(
        F.max(F.struct((-F.col("level")).alias("near"), "size", "parent_turn"))["parent_turn"].alias("parent_turn")
    )


def find_threads(parents: DataFrame) -> DataFrame:
    """Adds the first message of each reply's thread (``thread_turn``) and its ``depth`` below it.

    Every round doubles the steps that a message looks up, so a chain of a
    thousand replies takes ten rounds.  Messages that have reached their thread's
    first one look up nothing more.
    """
    up = stage_table(parents.selectExpr("conv_id", "turn", "parent_turn", "parent_turn as thread_turn", "1 as depth", "true as moved"), "threads")
    while True:
        above = up.select("conv_id", F.col("turn").alias("thread_turn"), F.col("thread_turn").alias("above"), F.col("depth").alias("more"))
        climbed = up.where("moved").join(above, ["conv_id", "thread_turn"], "left").select(
            "conv_id", "turn", "parent_turn", F.coalesce("above", "thread_turn").alias("thread_turn"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("above").isNotNull().alias("moved"),
        )
        up = stage_table(up.where("not moved").unionByName(climbed), "threads")
        if up.where("moved").isEmpty():
            return up.drop("moved")


def link_quotations(messages: DataFrame) -> DataFrame:
    """The messages without quotes, in reply order, each as a ``chat`` segment for training.

    Rows are sorted by conversation, thread and turn, so a reply follows what it
    answers.  A message that quotes nothing known begins a thread.  Messages
    without ``conv_id`` or ``turn`` link with none; rows that repeat a turn all stay.
    """
    parsed = stage_table(parse_messages(messages), "parsed")
    threads = find_threads(find_parents(parsed))
    linked = parsed.drop("own", "quoted").join(threads, ["conv_id", "turn"], "left")
    text = F.coalesce("text", F.lit(""))
    return linked.select(
        "conv_id", F.coalesce("thread_turn", "turn").alias("thread_turn"), "turn", "parent_turn",
        F.coalesce("depth", F.lit(0)).alias("depth"), "role", "text",
        F.concat(F.lit("<|"), F.coalesce("role", F.lit("user")), F.lit("|>\n"), text, F.lit("\n")).alias("chat"),
    ).orderBy("conv_id", "thread_turn", "turn")
