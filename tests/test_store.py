import os
import datetime as dt

from playcf.operators.store import (
    expire,
    expiry_cutoff,
    latest_per_key,
    migrate_recommids,
    recommid_collisions,
    top_fraction_stored,
    top_n_stored,
    upsert,
    user_recommendation_lists,
)
from playcf.sinks.snapshots import SnapshotTable
from playcf.sinks.writers import KeyedStore, append_text_table
from playcf.sources.schemas import RECOMMENDATIONS

T0 = 1706659200


def recs(spark, rows):
    return spark.createDataFrame(rows, RECOMMENDATIONS)


def triples(df):
    return sorted((r["userid"], r["itemid"], r["pref"]) for r in df.collect())


def test_upsert_replaces_by_pair_and_is_idempotent(spark):
    stored = recs(spark, [("u1_a", "u1", "a", 1.0, T0), ("u1_b", "u1", "b", 2.0, T0), ("u1b", "u1", "b", 2.5, T0 - 9)])
    batch = recs(spark, [("u1_b", "u1", "b", 5.0, T0 + 1), ("u2_a", "u2", "a", 3.0, T0 + 1)])
    once = upsert(stored, batch)
    assert triples(once) == [("u1", "a", 1.0), ("u1", "b", 5.0), ("u2", "a", 3.0)]
    assert triples(upsert(once, batch)) == triples(once)


def test_batch_winner_is_latest_then_largest(spark):
    batch = recs(
        spark,
        [
            ("u_a", "u", "a", 1.0, T0), ("u_a", "u", "a", 0.5, T0 + 10800),
            ("u_b", "u", "b", 1.0, T0), ("u_b", "u", "b", 2.0, T0),
            ("u_c", "u", "c", 1.0, T0), ("u_c", "u", "c", 1.0, T0),
        ],
    )
    assert triples(latest_per_key(batch)) == [("u", "a", 0.5), ("u", "b", 2.0), ("u", "c", 1.0)]


def test_expiry_keeps_the_cutoff_second(spark):
    assert expiry_cutoff("2024-03-01", 30) == 1706659200
    rows = recs(spark, [("x", "u", "a", 1.0, 1706659200), ("y", "u", "b", 1.0, 1706659199)])
    assert [r["recommid"] for r in expire(rows, dt.date(2024, 3, 1)).collect()] == ["x"]


def test_migration_keeps_one_document_per_pair(spark):
    rows = recs(spark, [("ua", "u", "a", 1.0, T0 - 5), ("u_a", "u", "a", 0.5, T0), ("u_b", "u", "b", 1.0, T0)])
    got = {(r["recommid"], r["pref"]) for r in migrate_recommids(rows).collect()}
    assert got == {("u_a", 0.5), ("u_b", 1.0)}


def test_stored_views(spark):
    rows = recs(spark, [(f"u_{i}", "u", i, p, T0) for i, p in [("a", 1.0), ("b", 3.0), ("c", 3.0), ("d", 0.5)]])
    top = [(r["itemid"], r["rank"]) for r in top_n_stored(rows, 3).orderBy("rank").collect()]
    assert top == [("b", 1), ("c", 2), ("a", 3)]
    assert sorted(r["itemid"] for r in top_fraction_stored(rows).collect()) == ["b", "c"]
    lists = user_recommendation_lists(rows).first()
    assert (lists["items"], lists["n_items"], lists["updated"]) == (["b", "c", "a", "d"], 4, T0)


def test_collisions_of_legacy_ids(spark):
    pairs = spark.createDataFrame([("1", "23"), ("12", "3"), ("4", "5")], "userid string, itemid string")
    row = recommid_collisions(pairs).first()
    assert (row["legacy_id"], row["n_pairs"], row["pairs"]) == ("123", 2, ["12_3", "1_23"])


def test_snapshots_and_keyed_store(spark, work_dir):
    store = KeyedStore(spark, f"{work_dir}/store", keys=("recommid",))
    store.seed(recs(spark, [("u1_a", "u1", "a", 1.0, T0)]))
    store.write(recs(spark, [("u1_a", "u1", "a", 2.0, T0 + 1), ("u2_b", "u2", "b", 1.0, T0 + 1)]))
    after = triples(store.read())
    store.write(recs(spark, [("u1_a", "u1", "a", 2.0, T0 + 1), ("u2_b", "u2", "b", 1.0, T0 + 1)]))
    assert triples(store.read()) == after == [("u1", "a", 2.0), ("u2", "b", 1.0)]
    assert store.table.versions() == [1, 2, 3]


def test_text_table_appends(spark, work_dir):
    batch = recs(spark, [("u_a", "u", "a", 0.1234, T0)])
    append_text_table(batch, f"{work_dir}/text")
    table = append_text_table(batch, f"{work_dir}/text")
    rows = table.collect()
    assert len(rows) == 2 and abs(rows[0]["pref"] - 0.1234) < 1e-6
    assert table.schema.simpleString() == "struct<userid:string,itemid:string,pref:float>"


def test_a_killed_write_does_not_block_later_ones(spark, work_dir):
    table = SnapshotTable(spark, f"{work_dir}/table")
    table.commit(spark.range(2))
    os.makedirs(f"{work_dir}/table/v000002")
    assert table.commit(spark.range(3)).count() == 3
    assert table.read().count() == 3


def test_text_table_keeps_spaces_and_empty_ids(spark, work_dir):
    ids = ["ab ", " ab", "", None]
    recs = spark.createDataFrame([(i, "game", 0.5) for i in ids], "userid string, itemid string, pref double")
    assert {r.userid for r in append_text_table(recs, f"{work_dir}/text").collect()} == set(ids)
