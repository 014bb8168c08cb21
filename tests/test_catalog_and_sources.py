"""Catalog operations, relational helpers and file scans on made-up rows."""

import json
import os

from pyspark.sql import functions as F

from starflow.operators.relational import (filter_equals, filter_non_empty, preview,
                                           project_positions, project_rename, union_all)


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_relational_helpers(spark):
    df = spark.createDataFrame([("a", "", 1), ("b", "x", 2), ("c", None, 3)], "k string, t string, n int")
    assert project_positions(df, [2, 0], ["num", "key"]).columns == ["num", "key"]
    assert project_rename(df, {"twice": F.col("n") * 2, "key": "k"}).first().asDict() == {"twice": 2, "key": "a"}
    assert [r.k for r in filter_non_empty(df, "t").collect()] == ["b"]
    assert filter_equals(df, k="c", n=3).count() == 1
    assert union_all(df, df, df).count() == 9
    assert [r.k for r in preview(df, 2, ["n"]).collect()] == ["a", "b"]
