"""Rows that real corpora have: no id, repeated rows, nulls everywhere, columns whose names clash."""

import pytest
from pyspark.sql import functions as F

from playcf.llm import decontamination, exact_duplicates, language, mixing, near_duplicates
from playcf.llm import quotations, repeated_passages, secret_scan, shards, toxicity

CLASHING = (
    "shard", "slot", "topic", "n_tokens", "probability", "weight", "tokens", "doc", "node", "digest", "bucket", "size",
    "component", "kept", "spans", "rejected", "score", "lang_pred", "_bucket", "_lang",
)
PASSAGE = " ".join(f"word{k} goes here" for k in range(40))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts are made up; row 5 comes twice, and two rows have no id."""
    rows = [
        (1, PASSAGE, "en", "web"), (5, PASSAGE + " more", "en", "web"), (5, PASSAGE + " more", "en", "web"), (7, None, None, None),
        (None, PASSAGE, None, "web"), (None, None, None, None), (8, "", "en", None), (9, "alone in the world", None, "web"),
    ]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return made.withColumns({name: F.lit("x") for name in CLASHING}).cache()


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(None, None), (None, PASSAGE), ("1", "alone in"), ("1", "alone in")], "item_id string, text string")


def ids(found):
    return sorted((r["doc_id"] for r in found.select("doc_id").collect()), key=lambda i: (i is None, i))


ALL = [1, 5, 5, 7, 8, 9, None, None]


def test_every_row_has_one_result(docs, items):
    model = language.train(docs)
    chain = toxicity.train(docs, docs.selectExpr("doc_id", "1 as toxic"), ["toxic"])
    for found in (
        near_duplicates.near_duplicate_groups(docs), decontamination.find_contamination(docs, items), language.identify(docs, model),
        toxicity.score_toxicity(docs, chain, ["toxic"]), secret_scan.find_secrets(docs), exact_duplicates.text_digests(docs),
        shards.number_rows(shards.shard_documents(docs, shards.even_tree(2)), "shard", ["doc_id", "text"], "slot"),
    ):
        assert ids(found) == ALL


def test_filters_keep_all_columns(docs, items):
    for found in (
        near_duplicates.drop_near_duplicates(docs), decontamination.remove_contamination(docs, items),
        language.drop_unknown_language(docs, language.train(docs)), mixing.sample_documents(docs),
    ):
        assert found.columns == docs.columns
        found.collect()


def test_rows_that_repeat_an_id_stay_or_go_together(docs):
    assert ids(near_duplicates.drop_near_duplicates(docs)) == [1, 7, 8, 9, None, None]
    assert ids(near_duplicates.drop_near_duplicates(docs.where("doc_id >= 5"))) == [5, 5, 7, 8, 9]


def test_passages_go_from_rows_with_a_later_id(docs):
    found = [(r.doc_id, bytes(r.kept)) for r in repeated_passages.remove_repeats(docs).collect()]
    assert found == [(5, b" more")] * 2


def test_messages_without_keys(spark):
    rows = [(None, None, None, None), (1, None, "user", "> quoted\nsaid"), (1, 0, None, ""), (1, 0, None, "")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("own", F.lit(1))
    assert quotations.link_quotations(messages).count() == 4
