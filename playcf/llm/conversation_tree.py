"""The tree of shared beginnings of conversations.

Each distinct sequence of first turns is a node; a conversation passes through
one node per turn, from the root without turns to the node it ends at.  Training
on the tree reads a shared beginning once instead of once per conversation.

Conversations are first grouped by digests of blocks of ``BLOCK`` turns: those
that agree in all blocks so far and in the next one are one group, however many
they are.  Single turns are looked at only inside blocks where groups of the same
beginning part; everywhere else, the turns of a block form a chain of nodes with
the same members.

A node belongs to the member with the smallest id, and each conversation owns the
lower end of its path.  What a subtree adds up to is therefore what its members own,
less what the node's owner has further up; no step goes through the tree level by
level, so long conversations need no more jobs than short ones.

Turns are compared by 128-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playcf.llm.lookup import look_up
from playcf.session import stage_table

BLOCK = 4
#: Ids of conversations that are joined to one piece of text before they are hashed.
IDS_A_PIECE = 4096
NO_IDS = hashlib.sha256(b"").hexdigest()

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]

_PATH = ["low", "high"]
_SUMS = ["n_convs", "n_ends"]


def _both(made, *columns: str) -> list[Column]:
    """The two halves of a path, each made by ``made`` from its column."""
    return [made(c).alias(c) for c in columns]


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Turns by ``conv_id`` and ``place``, from 1, with the two halves of their hash and their length.

    Turns are ordered by ``turn``, null first, then by role and text.  Null roles
    and texts are empty.  Rows without ``conv_id`` belong to no conversation.
    """
    clean = turns.where("conv_id is not null").select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text"))
    return clean.withColumn("place", place).select(
        "conv_id", "place", F.xxhash64("place", "role", "text").alias("low"), F.xxhash64("text", "role", "place").alias("high"),
        F.length("text").cast("long").alias("length"),
    )


def _blocks(turns: DataFrame, block: int) -> DataFrame:
    """One row per conversation and block: the path before it and after it, and its turns.

    The path after some turns is the exclusive or of their hashes, which hold their places.
    """
    blocks = turns.groupBy("conv_id", F.floor((F.col("place") - 1) / block).alias("block")).agg(
        *_both(F.bit_xor, *_PATH), F.sort_array(F.collect_list(F.struct("place", "length", *_PATH))).alias("turns")
    )
    so_far = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.lead("block").over(Window.partitionBy("conv_id").orderBy("block")).isNull()
    after = [F.bit_xor(c).over(so_far) for c in _PATH]
    return blocks.select(
        "conv_id", "block", "turns", last.alias("last"), *(a.alias(c) for a, c in zip(after, _PATH, strict=True)),
        *(a.bitwiseXOR(F.col(c)).alias(f"{c}_before") for a, c in zip(after, _PATH, strict=True)),
    )


def _turns_of(groups: DataFrame, sums: list[str]) -> DataFrame:
    """Each turn of each group with its path and the path of the turn before; ``sums`` go along.

    Conversations that end in a block end at its last turn.
    """
    step = lambda done, turn: F.struct(*(done[c].bitwiseXOR(turn[c]).alias(c) for c in _PATH))
    start = F.struct(*(F.col(f"{c}_before").alias(c) for c in _PATH))
    path = lambda k: F.aggregate(F.slice("turns", 1, k), start, step)
    each = F.transform(
        F.sequence(F.lit(1), F.size("turns")),
        lambda k: F.struct(F.element_at("turns", k)["place"].alias("depth"), F.element_at("turns", k)["length"].alias("length"),
                           path(k).alias("path"), path(k - 1).alias("parent"), (k == F.size("turns")).alias("at_end")),
    )
    opened = groups.select("conv_id", "parted", *sums, F.explode(each).alias("at"))
    ends = {"n_ends": F.when(F.col("at.at_end"), F.col("n_ends")).otherwise(0)}
    return opened.select(
        "conv_id", "parted", F.col("at.depth").cast("long").alias("depth"), "at.length", *(F.col(f"at.path.{c}").alias(c) for c in _PATH),
        *(F.col(f"at.parent.{c}").alias(f"parent_{c}") for c in _PATH), *(ends.get(s, F.col(s)).alias(s) for s in sums),
    )


def _nodes(groups: DataFrame, sums: list[str]) -> DataFrame:
    """The nodes of all groups: turns of blocks where siblings part are merged by path, others stand as they are."""
    turns = _turns_of(groups, sums)
    keys = ["depth", *_PATH]
    rest = {"conv_id": F.min, "length": F.min, "parent_low": F.min, "parent_high": F.min}
    merged = turns.where("parted").groupBy(*keys).agg(*(f(c).alias(c) for c, f in rest.items()), *_both(F.sum, *sums))
    return turns.where("not parted").select(merged.columns).unionByName(merged)


def _ends_hashed(ends: DataFrame) -> DataFrame:
    """The hash of all ids that end at each path, in order and joined by commas.

    Ids are first joined in pieces of bounded length, in parallel also within one
    path.  A hash can only be taken from front to back, so one task then reads the
    pieces of a path one after the other and holds one at a time.
    """
    pieces = ends.groupBy(*_PATH, F.floor(F.col("conv_id") / IDS_A_PIECE).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_set("conv_id")).cast("array<string>"), ",").alias("ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, running = None, None
        for batch in batches:
            done = []
            for low, high, ids in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
                if (low, high) != path:
                    if path:
                        done.append((*path, running.hexdigest()))
                    path, running = (low, high), hashlib.sha256(ids.encode())
                else:
                    running.update(b"," + ids.encode())
            yield rows(done)
        if path:
            yield rows([(*path, running.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done, strict=True)) or [()] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)], [*_PATH, "hashed"])

    ordered = pieces.repartition(*_PATH).sortWithinPartitions(*_PATH, "piece").select(*_PATH, "ids")
    return ordered.mapInArrow(digest, "low long, high long, hashed string")


def conversation_tree(turns: DataFrame, conversations: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per node of the tree over ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` lists every ``conv_id`` once or more, those without turns
    too.  A node has ``conv_id`` (its smallest member) and ``depth``, which together
    name it; ``parent_conv_id``, ``n_convs``, ``n_children``; ``n_leaves`` and
    ``saved_tokens`` of its subtree; and ``ends_sha256`` over the members that end at it.
    Without conversations there is no node.
    """
    blocks = stage_table(_blocks(numbered_turns(turns), block), "blocks")
    ends = conversations.where("conv_id is not null").select("conv_id").distinct().join(
        blocks.where("last").select("conv_id", *_PATH), "conv_id", "left"
    ).select("conv_id", *_both(lambda c: F.coalesce(c, F.lit(0)), *_PATH))
    ends = stage_table(ends, "ends")

    before = [f"{c}_before" for c in _PATH]
    groups = stage_table(blocks.groupBy("block", *before, *_PATH).agg(
        F.min("conv_id").alias("conv_id"), F.min("turns").alias("turns"), F.count("*").alias("n_convs"), F.sum(F.col("last").cast("long")).alias("n_ends")
    ), "groups")
    # Beginnings part in the first block as a rule, so it is always looked at turn by turn.
    later = groups.where("block > 0")
    siblings = stage_table(later.groupBy("block", *before).agg(F.count("*").alias("n")), "siblings")
    later = look_up(later, siblings, ["block", *before], "n").withColumn("parted", F.col("n") > 1).drop("n")
    groups = stage_table(groups.where("block = 0").withColumn("parted", F.lit(True)).unionByName(later), "marked_groups")
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if(F.expr("low = 0 and high = 0")).alias("n_ends"))
    root = root.where("n_convs > 0").selectExpr("0L as depth", "0L as low", "0L as high", "0L as length", "null as parent_low", "null as parent_high", "*")
    nodes = stage_table(_nodes(groups, _SUMS).unionByName(root), "nodes")

    own = {"leaves": (F.col("n_ends") == F.col("n_convs")).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("length")}
    owned = nodes.groupBy("conv_id").agg(*(F.sum(v).alias(k) for k, v in own.items()))
    of_groups = blocks.join(owned, "conv_id").groupBy("block", *before, *_PATH).agg(*_both(F.sum, *own))
    below = _nodes(groups.select("block", *before, *_PATH, "conv_id", "turns", "parted").join(of_groups, ["block", *before, *_PATH]), list(own))
    whole = owned.agg(*_both(F.sum, *own)).selectExpr("0L as depth", "0L as low", "0L as high", "*").where("leaves is not null")
    below = below.select("depth", *_PATH, *own).unionByName(whole)

    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_low").alias("low"), F.col("parent_high").alias("high"))
    children = children.agg(F.count("*").alias("n_children"))
    by_depth = Window.partitionBy("conv_id").orderBy("depth")
    up = {f"{k}_up": F.coalesce(F.sum(v).over(by_depth.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) for k, v in own.items()}
    full = stage_table(
        nodes.withColumns(up).withColumn("first", F.row_number().over(by_depth) == 1)
        .join(below, ["depth", *_PATH]).join(children, ["depth", *_PATH], "left").join(_ends_hashed(ends), _PATH, "left")
        .select(
            "conv_id", "depth", *_PATH, "parent_low", "parent_high", "n_convs", "first", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
            (F.col("leaves") - F.col("leaves_up")).alias("n_leaves"), (F.col("saved") - F.col("saved_up")).alias("saved_tokens"),
            F.coalesce("hashed", F.lit(NO_IDS)).alias("ends_sha256"),
        ),
        "full_nodes",
    )
    # Only the first node that a conversation owns has a parent that belongs to another one.
    parents = full.where("n_children > 0").select(
        (F.col("depth") + 1).alias("depth"), F.col("low").alias("parent_low"), F.col("high").alias("parent_high"),
        F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("uses"),
    )
    firsts = look_up(full.where("first and depth > 0"), parents, ["depth", "parent_low", "parent_high"], "uses")
    others = full.where("not first or depth = 0").withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id")))
    return firsts.select(COLUMNS).unionByName(others.select(COLUMNS))
