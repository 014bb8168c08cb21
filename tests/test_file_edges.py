"""Rows that raw files may hold: broken lines, odd numbers, line breaks, long chains."""

import pytest
from pyspark.sql import functions as F

from starflow.functions.text import number_or_null
from starflow.operators.graph import connected_components
from starflow.plans.similarity import rare_songs
from starflow.plans.pipelines import load_keyed_star
from starflow.sources import sinks, tables
from tests.conftest import data_dir


def test_numbers_round_once(spark):
    df = spark.createDataFrame([("0.4999999",), ("0.5",), ("1.54111E+12",)], "x string")
    assert [r[0] for r in df.select(number_or_null("x", "bigint")).collect()] == [0, 1, 1541110000000]


def test_csv_keeps_line_breaks(spark, tmp_path):
    rows = [('a\nb', 'c,"d"'), ("", " e ")]
    sinks.write_csv_quoted(spark.createDataFrame(rows, "x string, y string"), str(tmp_path / "t"))
    back = sinks.read_csv_text(spark, str(tmp_path / "t"), ["x", "y"])
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_long_chain_is_one_component(spark):
    chain = [(i, i) for i in range(300)] + [(i + 1, i) for i in range(299)]
    found = connected_components(spark.createDataFrame(chain, "member long, key long"))
    assert {(r.component) for r in found.collect()} == {0} and found.count() == 300


def test_similar_users_share_a_rare_song(spark):
    sets = {u: {(u * 7 + i * (1 + u % 3)) % 11 for i in range(7)} for u in range(12)}
    rows = [(u, s, len(v)) for u, v in sets.items() for s in v]
    rare: dict[int, set[int]] = {}
    for r in rare_songs(spark.createDataFrame(rows, "user_id long, song_id long, n long"), 0.5).collect():
        rare.setdefault(r.user_id, set()).add(r.song_id)
    for a in sets:
        for b in sets:
            if 2 * len(sets[a] & sets[b]) >= len(sets[a] | sets[b]):
                assert rare[a] & rare[b]


def test_strict_load_refuses_null_keys(spark, tmp_path):
    root = data_dir("sf0.001")
    songs = tables.song_records(spark, root).withColumn("song_id", F.lit(None).cast("string"))
    with pytest.raises(ValueError, match="song_id_not_null"):
        load_keyed_star(spark, str(tmp_path / "star"), tables.log_events(spark, root), songs, strict=True)
    assert not (tmp_path / "star").exists()
