"""Joining many rows with a table of one row per key, when a few keys have most of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is frequent if its share of all rows is above one in this number, so there are fewer frequent keys than that.
MOST_FREQUENT = 10_000


def look_up(rows: DataFrame, table: DataFrame, keys: Sequence[str], uses: str) -> DataFrame:
    """The rows with the columns of ``table``; rows without a partner, or with a null key, go.

    ``table`` has each key once, and in ``uses`` how many rows have it at most.
    Frequent keys, of which there are fewer than ``MOST_FREQUENT`` at any size, are sent to
    every task, so their rows stay spread out; the other rows are shuffled by key.
    Both inputs are read twice and should be written tables.
    """
    keys = list(keys)
    total = table.agg(F.sum(uses)).first()[0] or 0
    frequent = F.col(uses) * MOST_FREQUENT > total
    often = rows.join(F.broadcast(table.where(frequent)), keys)
    rest = rows.join(F.broadcast(table.where(frequent).select(keys)), keys, "left_anti")
    return often.unionByName(rest.join(table.where(~frequent), keys))
