"""Documents for an index: bulk-load files, and what the index connector is told."""

import glob
import json
import os

import pytest

from playcf.plans import sql, store
from playcf.sinks import read_bulk_files, write_bulk_files, write_elasticsearch
from playcf.sources.schemas import RECOMMENDATIONS
from tests.oracle import assert_same, connect

RECORDS = [("u_a", "u", "a", 0.5, 10), ("u_a", "u", "a", 0.25, 20), ('v_"b\n', "v", '"b\n', None, 10), ("w_é", "w", "é", 1.0, 10)]


def contents(path):
    texts = (open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path) if f.startswith("part-"))
    return sorted(text for text in texts if text)


def test_bulk_files_hold_an_action_and_a_document_for_each_id(spark, work_dir):
    recs = spark.createDataFrame(RECORDS, RECOMMENDATIONS)
    write_bulk_files(recs, f"{work_dir}/first", index="games", files=2, most_documents=1)
    lines = [json.loads(line) for text in contents(f"{work_dir}/first") for line in text.splitlines()]
    assert len(contents(f"{work_dir}/first")) == 3
    loaded = {action["index"]["_id"]: document for action, document in zip(lines[::2], lines[1::2], strict=True)}
    assert {action["index"]["_index"] for action in lines[::2]} == {"games"}
    assert loaded["u_a"] == {"recommid": "u_a", "userid": "u", "itemid": "a", "pref": 0.25, "timestamp": 20}
    assert {tuple(r) for r in read_bulk_files(spark, f"{work_dir}/first").collect()} == set(RECORDS[1:])

    write_bulk_files(recs.repartition(3), f"{work_dir}/again", index="games", files=2, most_documents=1)
    assert contents(f"{work_dir}/again") == contents(f"{work_dir}/first")


def test_failed_writes_leave_no_documents(spark, work_dir):
    recs = spark.createDataFrame([*RECORDS, (None, "x", "c", 0.1, 10)], RECOMMENDATIONS)
    with pytest.raises(Exception, match="has no recommid"):
        write_bulk_files(recs, f"{work_dir}/failed")
    assert not glob.glob(f"{work_dir}/failed/*")


def test_export_equals_sql(spark, data_dir, work_dir):
    source = os.path.join(data_dir, "sf0.001")
    assert_same(store.bulk_document_export(spark, source, work_dir), connect(source), sql.LATEST_UPDATES_SQL)


class StandInWriter:
    """Takes the place of a DataFrame and its writer, and notes what it is told."""

    def __init__(self):
        self.told, self.write = {}, self

    def select(self, *columns):
        return self._note("columns", columns)

    def format(self, name):
        return self._note("format", name)

    def options(self, **options):
        return self._note("options", options)

    def mode(self, mode):
        return self._note("mode", mode)

    def save(self):
        self._note("saved", True)

    def _note(self, key, value):
        self.told[key] = value
        return self


def test_index_connector_replaces_documents_by_id():
    recs = StandInWriter()
    write_elasticsearch(recs, options={"es.nodes": "search-1"})
    assert recs.told == {
        "columns": ("recommid", "userid", "itemid", "pref", "timestamp"), "format": "org.elasticsearch.spark.sql", "mode": "append", "saved": True,
        "options": {
            "es.resource": "recommended/users_recomm", "es.mapping.id": "recommid", "es.index.auto.create": "true",
            "es.write.operation": "index", "es.nodes": "search-1",
        },
    }
