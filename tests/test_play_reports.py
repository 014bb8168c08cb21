"""Repairs, concurrency and key drift against independent answers."""

import json

import pytest

from starflow import jobs
from starflow.plans import concurrency, keyed, repairs
from starflow.plans.schema_drift import log_schema_drift
from starflow.sources import tables
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck

REPAIRS_SQL = repairs.repairs_sql(keyed.KEYED_SONGPLAYS_SQL, keyed.KEYED_SONGS_SQL, keyed.KEYED_ARTISTS_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repairs_match_sql(spark, scale):
    root = data_dir(scale)
    assert_same_rows(jobs.unmatched_play_repairs(spark, root), duck(root), REPAIRS_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_peaks_match_sql(spark, scale):
    root = data_dir(scale)
    assert_same_rows(jobs.peak_concurrent_plays_hourly(spark, root), duck(root),
                     concurrency.PEAK_CONCURRENT_PLAYS_HOURLY_SQL)


def test_long_plays_run_through_quiet_hours(spark):
    hour = 3_600_000
    # Made-up plays: one over three hours, one that ends as another starts, one for a moment.
    rows = [(0, 3 * 3600.0), (5 * hour, 100.0), (5 * hour + 100_000, 50.5), (6 * hour, 1e-9), (8 * hour - 1000, 1.0)]
    blank = {c: "CAST(NULL AS string)" for c in tables.LOG_COLUMNS if c not in ("ts", "length", "page")}
    df = spark.createDataFrame(rows, "ts bigint, length double").selectExpr(
        "*", "'NextSong' AS page", *[f"{v} AS {c}" for c, v in blank.items()])
    got = concurrency.peak_concurrent_plays_hourly(df).selectExpr(
        "unix_millis(hour_start) AS h", "peak_plays", "unix_millis(peak_at) AS at").orderBy("h").collect()
    assert [tuple(r) for r in got] == [(0, 1, 0), (hour, 1, hour), (2 * hour, 1, 2 * hour), (5 * hour, 1, 5 * hour),
                                       (6 * hour, 1, 6 * hour), (7 * hour, 1, 8 * hour - 1000)]


def _types(line: str) -> set:
    """(key, type) pairs of a JSON object, numbers told apart by their text."""
    kinds = {str: "string", bool: "boolean", type(None): "null", list: "array", dict: "object"}
    pairs = json.JSONDecoder(object_pairs_hook=lambda p: ("object", p), parse_int=lambda x: ("integer",),
                             parse_float=lambda x: ("decimal",)).decode(line)[1]
    return {(k, v[0] if isinstance(v, tuple) else kinds[type(v)]) for k, v in pairs}


def test_drift_tells_numbers_apart(spark):
    line = '{"a":1,"a":1.0,"b":1e2,"c":123456789012345678901234567890,"d":{"a":2},"e":[1],"f":"1.5","g":false}'
    got = log_schema_drift(spark.createDataFrame([(line, "f")], "line string, src_file string"), ["$['g']", "$.h"])
    assert {(r.json_key, r.value_type, r.expected) for r in got.collect()} == {
        ("a", "integer", False), ("a", "decimal", False), ("b", "decimal", False), ("c", "integer", False),
        ("d", "object", False), ("e", "array", False), ("f", "string", False), ("g", "boolean", True),
        ("h", "missing", True)}
