"""Partitioned tables and the store on them: what a write touches, and what a killed one leaves."""

import pytest

from playcf.operators.store import PAIR_KEY, expire, upsert
from playcf.sinks.writers import KeyedStore
from playcf.sources.schemas import RECOMMENDATIONS


def records(spark, users, pref=1.0, timestamp=1_546_000_000):
    rows = [(f"{u}_{i}", u, i, pref, timestamp) for u in users for i in ("a", "b")]
    return spark.createDataFrame(rows, RECOMMENDATIONS)


def same(found, expected):
    return sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


@pytest.fixture()
def store(spark, work_dir):
    made = KeyedStore(spark, f"{work_dir}/store", PAIR_KEY, partitions=8)
    made.seed(records(spark, [f"u{k}" for k in range(50)]))
    return made


def test_a_batch_for_one_user_rewrites_one_partition(spark, store):
    before, old = store.table.manifest()["files"], store.read()
    batch = records(spark, ["u7"], 2.0)
    assert same(store.write(batch), upsert(old, batch, PAIR_KEY))
    after = store.table.manifest()["files"]
    assert len(before) == 8 and sum(after[p] != before[p] for p in before) == 1
    assert same(store.table.read(1), old)


def test_of_two_writes_at_once_one_fails(spark, store):
    def other_write(stored):
        store.write(records(spark, ["u8"], 3.0))
        return stored

    with pytest.raises(RuntimeError, match="came first"):
        store.table.update([1], other_write)
    assert {r.pref for r in store.read().where("userid = 'u8'").collect()} == {3.0}


def test_expiry_leaves_other_partitions_alone(spark, store):
    store.write(records(spark, ["old"], timestamp=1))
    before, rows = store.table.manifest()["files"], store.read()
    assert same(store.expire("2019-01-01", 30), expire(rows, "2019-01-01", 30))
    assert sum(store.table.manifest()["files"].get(p) != f for p, f in before.items()) == 1
    merged = upsert(store.read(), records(spark, ["u1"], 5.0), PAIR_KEY)
    assert same(store.write(records(spark, ["u1"], 5.0), "2019-03-01", 30), expire(merged, "2019-03-01", 30))
    assert store.read().isEmpty() and store.table.manifest()["files"] == {}


def test_changes_stay_in_their_partitions(spark, store):
    part = next(iter(store.table.parts_of(records(spark, ["u1"]))))
    with pytest.raises(ValueError, match="other partitions"):
        store.table.update([part], lambda stored: records(spark, [f"u{k}" for k in range(50)]))


def test_null_keys_and_empty_batches(spark, store):
    odd = spark.createDataFrame([("x", None, "a", 1.0, 5)], RECOMMENDATIONS)
    assert store.write(odd).where("userid is null").count() == 1
    assert store.write(odd.limit(0)).count() == 101
