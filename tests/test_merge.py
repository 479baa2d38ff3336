"""Merging the files of finished micro-batches: no row changes for readers, and the load goes on."""

import os
from collections import Counter

import pytest

from stratus.operators import catalog
from stratus.schemas import OBSERVATION_COLUMNS
from stratus.streaming import merge
from tests.test_streaming import _land, _run, _setup, _staged_files


def rows_of(frame):
    return Counter(map(tuple, frame.select(*OBSERVATION_COLUMNS).collect()))


def test_merge_between_runs_of_the_continuous_load(spark, scratch_dir, odd, monkeypatch):
    ns, table = _setup(spark, scratch_dir)
    view, landing, checkpoint = f"{ns}.readings", os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "checkpoint")
    files = _staged_files(spark, odd, scratch_dir, 8)
    _land(files[:4], landing)
    _run(spark, landing, ns, checkpoint)
    stored = rows_of(spark.table(table))
    merged = merge.merge_batches(spark, table, view)
    assert rows_of(merged) == stored
    assert len(merged.inputFiles()) < len(spark.table(table).inputFiles())

    _land(files[4:7], landing)
    _run(spark, landing, ns, checkpoint)
    after = rows_of(spark.table(table))
    new_ids = [r[0] for r in after - stored]
    assert rows_of(spark.table(view)) == after and min(new_ids) > max(r[0] for r in stored)

    def fails(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(catalog, "materialize_view", fails)
        merge.merge_batches(spark, table, view)
    assert rows_of(spark.table(view)) == after

    _land(files[7:], landing)
    _run(spark, landing, ns, checkpoint)
    final = rows_of(spark.table(table))
    for _ in range(2):
        assert rows_of(merge.merge_batches(spark, table, view)) == final


def test_merge_of_an_empty_table(spark, scratch_dir):
    ns = os.path.basename(scratch_dir).replace("-", "_")
    catalog.ensure_observation_table(spark, f"{ns}.observations", batch_column="load_batch")
    for _ in range(2):
        assert merge.merge_batches(spark, f"{ns}.observations", f"{ns}.readings").collect() == []
