"""Mixing sources to target weights by iterative proportional fitting.

The corpus is summed to one row per cell (source, language, topic).  The cells'
token weights are then raked: scaled to the target shares of each dimension in
turn until all of them hold together.  A document is sampled with the
probability that its cell's raked weight asks for within a budget of tokens.
Cells too scarce for their weight stay whole, and the others fill the budget.
The draw depends on the document's id alone, so a repeated or partly lost run
keeps the same documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playcf.session import stage_table, table_path

DIMENSIONS = ("source", "lang", "topic")
#: Exponent on a value's share of the tokens: 1 keeps the corpus as it is, 0 makes all values equal.
TEMPER = 0.7
#: Raking ends when every share is this close to its target, relatively, or after so many rounds.
TOLERANCE, ROUNDS = 0.01, 12
#: The sample's budget as a share of the corpus's tokens.
BUDGET = 0.5


def text_topic(text: Column) -> Column:
    """A coarse topic by what a text carries: tabular data, legal notices, or prose."""
    legal = text.contains("icense") | text.contains("rights reserved") | text.contains("opyright")
    return F.when(text.contains(" | "), "tables").when(legal, "notices").otherwise("prose")


def count_tokens(text: Column) -> Column:
    """Words between white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def token_cells(docs: DataFrame, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Tokens per combination of values.  A document counts one token at least; null is a value of its own."""
    return docs.groupBy(*dimensions).agg(F.sum(F.greatest("n_tokens", F.lit(1))).cast("double").alias("tokens"))


def _targets(cells: DataFrame, dimension: str, weights: Mapping[str, float], temper: float) -> DataFrame:
    """Adds the target share of each cell's value: given weight times tempered share, summing to 1."""
    given = F.lit(1.0)
    for value, weight in weights.items():
        given = F.when(F.col(dimension) == value, F.lit(float(weight))).otherwise(given)
    values = cells.groupBy(dimension).agg((F.pow(F.sum("tokens"), F.lit(temper)) * F.first(given)).alias("_w"))
    total = values.agg(F.sum("_w")).first()[0] or 1.0
    values = values.select(F.col(dimension).alias("_value"), (F.col("_w") / F.lit(total)).alias(f"target_{dimension}"))
    return cells.join(values, cells[dimension].eqNullSafe(values["_value"])).drop("_value")


def rake(
    cells: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    weights: Mapping[str, Mapping[str, float]] | None = None,
    temper: float = TEMPER,
) -> DataFrame:
    """Adds each cell's ``weight``: shares of the tokens that meet the targets of all dimensions.

    ``weights`` multiplies the target of single values, e.g. ``{"lang": {"de": 2}}``;
    0 shuts a value out.  Cells without documents stay empty, so targets that
    only they could meet are approached as far as possible.
    """
    for d in dimensions:
        cells = _targets(cells, d, (weights or {}).get(d, {}), temper)
    cells = stage_table(cells.withColumn("weight", F.col("tokens")), "cells")
    for _ in range(ROUNDS):
        error = F.lit(0.0)
        for d in dimensions:
            share = F.sum("weight").over(Window.partitionBy(d))
            scale = F.when(share > 0, F.col(f"target_{d}") / share).otherwise(0.0)
            cells = cells.withColumn("_scale", scale).withColumn("weight", F.col("weight") * F.col("_scale"))
            if d != dimensions[0]:
                error = F.greatest(error, F.when(F.col("weight") > 0, F.abs(F.col(f"_scale_{d}") - 1)).otherwise(0.0))
            cells = cells.withColumnRenamed("_scale", f"_scale_{d}")
        cells = stage_table(cells.withColumn("_error", error).drop(*(f"_scale_{d}" for d in dimensions)), "raked")
        worst = cells.agg(F.max("_error")).first()[0]
        cells = cells.drop("_error")
        if worst is None or worst <= TOLERANCE:
            break
    return cells


def sampling_rates(cells: DataFrame, budget: float = BUDGET) -> DataFrame:
    """Adds ``probability``: weight over tokens times a factor, 1 at most.

    The factor is the one at which the sample is expected to hold the share
    ``budget`` of all tokens.  Each round gives what whole cells leave of the
    budget to the others, until no further cell is whole.  If all cells with a
    weight hold less than the budget, they all stay whole.
    """
    ratio = F.col("weight") / F.col("tokens")
    total = cells.agg(F.sum("tokens")).first()[0] or 0.0
    factor, whole = 0.0, -1
    while True:
        is_whole = (ratio * F.lit(factor) >= 1) & (ratio > 0)
        n, kept, weight = cells.agg(
            F.count_if(is_whole), F.sum(F.when(is_whole, F.col("tokens")).otherwise(0.0)), F.sum(F.when(is_whole, 0.0).otherwise(F.col("weight")))
        ).first()
        if n == whole or not weight:
            break
        factor, whole = max(factor, (budget * total - kept) / weight), n
    return cells.withColumn("probability", F.least(F.lit(1.0), ratio * F.lit(factor)))


def is_sampled(key: Column, probability: Column, seed: int = 0) -> Column:
    """A fixed draw per key against its probability."""
    return (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) / F.lit(2.0**53)) < probability


def attach_rates(docs: DataFrame, rates: DataFrame, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Each document with its cell's ``probability``."""
    rates = rates.select(*(F.col(d).alias(f"_{d}") for d in dimensions), "probability")
    same = [docs[d].eqNullSafe(rates[f"_{d}"]) for d in dimensions]
    return docs.join(rates, same, "left").drop(*(f"_{d}" for d in dimensions))


def sample_documents(docs: DataFrame, weights: Mapping[str, Mapping[str, float]] | None = None, temper: float = TEMPER) -> DataFrame:
    """The sampled documents, with the columns they came with."""
    columns = {"topic": text_topic(F.col("text")), "n_tokens": count_tokens(F.col("text"))}
    cells = token_cells(docs.select("source", "lang", *(c.alias(name) for name, c in columns.items())))
    rates = sampling_rates(rake(cells, weights=weights, temper=temper))
    chosen = attach_rates(docs.select(F.struct("*").alias("doc"), "source", "lang", columns["topic"].alias("topic")), rates)
    return chosen.where(is_sampled(F.col("doc.doc_id"), F.col("probability"))).select("doc.*")


def mixed_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per document: its cell, its sampling probability and whether it is in the sample."""
    docs = spark.read.parquet(table_path(source_dir, "documents")).select(
        "doc_id", "source", "lang", text_topic(F.col("text")).alias("topic"), count_tokens(F.col("text")).alias("n_tokens")
    )
    docs = stage_table(docs, "token_counts")
    rated = attach_rates(docs, sampling_rates(rake(token_cells(docs))))
    return rated.withColumn("sampled", is_sampled(F.col("doc_id"), F.col("probability")))
