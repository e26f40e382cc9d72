"""The corpus pipeline keeps finished stages, and its last one places every document that is left."""

import os

import pytest

import corpus_pipeline


def test_a_stopped_run_goes_on(spark, data_dir, work_dir, monkeypatch):
    src = os.path.join(data_dir, "sf0.001")
    calls = []

    def counted(name, stage, fail=None):
        def call(*args):
            calls.append(name)
            if name == fail:
                raise InterruptedError
            return stage(*args)

        return name, call

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(*s, fail="mixing") for s in stages])
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, src, work_dir)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(*s) for s in stages])
    found = corpus_pipeline.run(spark, src, work_dir)
    names = [name for name, _ in stages]
    assert calls == names[:4] + names[3:]
    docs = spark.read.parquet(f"{src}/documents.parquet")
    assert found.columns == [*docs.columns, "shard"]
    assert 0 < found.count() < docs.count() and found.where("shard not between 0 and 7").isEmpty()
