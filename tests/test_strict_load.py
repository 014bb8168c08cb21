"""Strict loads stop at the first bad file and keep everything before it."""

import pytest
from pyspark.sql import functions as F

from starflow import jobs
from starflow.plans import keyed, pipelines, strict_load
from starflow.session import new_run_dir
from starflow.sources import tables as t
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck, rows_of_spark


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_sql(spark, scale):
    root = data_dir(scale)
    assert_same_rows(jobs.strict_keyed_load(spark, root), duck(root), strict_load.STRICT_KEYED_LOAD_SQL)


def _good_tables(spark):
    root = data_dir("sf0.001")
    songs = t.song_records(spark, root).where("song_id IS NOT NULL AND artist_id IS NOT NULL")
    bad = "page = 'NextSong' AND (ts IS NULL OR userId IS NULL OR userId = '')"
    return songs, t.log_events(spark, root).where(f"NOT coalesce({bad}, false)")


def _load(spark, songs, events, fail=False):
    target = new_run_dir(spark, "strict_test")
    try:
        report = strict_load.load_keyed_star_strictly(spark, target, songs, events, f"{target}/report", fail)
        status = {r.src_file: r.status for r in report.collect()}
    except strict_load.RefusedFileError as e:
        status = str(e)
    return status, lambda name: sorted(rows_of_spark(pipelines.read_keyed_table(spark, target, name)), key=repr)


def test_a_bad_log_file_ends_the_load(spark):
    songs, events = _good_tables(spark)
    files = sorted(r.src_file for r in events.where("page = 'NextSong'").select("src_file").distinct().collect())
    refused = files[len(files) // 2]
    # One play of the refused file loses its user.
    line = events.where((F.col("src_file") == refused) & (F.col("page") == "NextSong")).agg(F.max("src_line")).first()[0]
    broken = events.withColumn("userId", F.when(
        (F.col("src_file") == refused) & (F.col("src_line") == line), "").otherwise(F.col("userId")))
    status, read = _load(spark, songs, broken)
    assert {f: s for f, s in status.items() if f in files} == {
        f: "loaded" if f < refused else "refused" if f == refused else "not reached" for f in files}
    before = events.where(F.col("src_file") < refused)
    expected = keyed.keyed_songplays(before, keyed.keyed_songs(songs), keyed.keyed_artists(songs))
    assert read("songplays") == sorted(rows_of_spark(expected), key=repr)
    assert read("users") == sorted(rows_of_spark(keyed.keyed_users(before)), key=repr)
    message, read = _load(spark, songs, broken, fail=True)
    assert refused in message and read("songplays") == sorted(rows_of_spark(expected), key=repr)


def test_everything_loads_without_bad_records(spark):
    songs, events = _good_tables(spark)
    status, read = _load(spark, songs, events, fail=True)
    assert set(status.values()) == {"loaded"}
    assert len(read("songplays")) == events.where("page = 'NextSong'").count()
