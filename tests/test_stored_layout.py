"""Where rows lie in stored files, and how raw files are read in parts."""

import json

import pytest

from starflow import jobs
from starflow.plans.layout import clustering_report
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lookup_tables_are_clustered(spark, scale):
    rows = jobs.session_lookup_clustering(spark, data_dir(scale)).collect()
    assert len(rows) == 3
    for r in rows:
        assert r.row_count >= r.partition_keys > 0
        assert (r.split_keys, r.scattered_keys, r.unsorted_keys) == (0, 0, 0)


@pytest.mark.parametrize("chunk_bits", [1, 20])
def test_broken_layouts_are_counted(spark, tmp_path, monkeypatch, chunk_bits):
    monkeypatch.setattr("starflow.plans.layout.CHUNK_BITS", chunk_bits)
    # Key a is fine, b is split, c is scattered, d falls, e repeats a value.
    parts = [[("a", 2), ("a", 10), ("b", 1), ("c", 1), ("d", 5), ("c", 2)],
             [("b", 2), ("d", 1), ("e", 3), ("e", 3), ("f", 1), ("f", 3), ("f", 2)]]
    for rows in parts:
        spark.createDataFrame(rows, "k string, v int").coalesce(1).write.mode("append").parquet(str(tmp_path / "t"))
    row = clustering_report(spark, str(tmp_path / "t"), "t", ["k"], "v").first()
    assert tuple(row) == ("t", 13, 6, 2, 1, 2)
