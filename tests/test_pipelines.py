"""Files-to-tables runs: published content, reruns, rejects and round trips."""

import glob
import os

from pyspark.sql import functions as F

from starflow import jobs
from starflow.plans import keyed, pipelines
from starflow.session import new_run_dir
from starflow.sources import tables as t
from tests.conftest import data_dir
from tests.oracle import rows_of_spark

ROOT = "sf0.001"


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _same(a, b, drop=()):
    assert sorted(rows_of_spark(a, drop), key=repr) == sorted(rows_of_spark(b, drop), key=repr)


def test_keyed_star_load_publishes_and_reruns(spark):
    root = data_dir(ROOT)
    target = new_run_dir(spark, "keyed_test")
    events, songs_in = t.log_events(spark, root), t.song_records(spark, root)
    first = {r.table_name: r.row_count for r in
             pipelines.load_keyed_star(spark, target, events, songs_in).collect()}

    def read(name):
        return pipelines.read_keyed_table(spark, target, name)

    _same(read("songs"), jobs.keyed_songs(spark, root))
    _same(read("artists"), jobs.keyed_artists(spark, root))
    _same(read("users"), jobs.keyed_users(spark, root))
    _same(read("time"), jobs.keyed_time(spark, root))
    _same(read("songplays"), jobs.keyed_songplays(spark, root))
    assert first["songplays"] == read("songplays").count()

    second = {r.table_name: r.row_count for r in
              pipelines.load_keyed_star(spark, target, events, songs_in).collect()}
    for name in ("songs", "artists", "users", "time"):
        assert second[name] == first[name]
    _same(read("users"), jobs.keyed_users(spark, root))
    assert second["songplays"] == 2 * first["songplays"]
    ids = [r[0] for r in read("songplays").select("songplay_id").orderBy("songplay_id").collect()]
    assert ids == list(range(1, 2 * first["songplays"] + 1))


def test_keyed_rejects_name_the_rule(spark):
    root = data_dir("odd")
    rejects = pipelines.keyed_rejects(t.song_records(spark, root), t.log_events(spark, root))
    rules = {(r.table_name, r.rule) for r in rejects.select("table_name", "rule").distinct().collect()}
    plays = t.log_events(spark, root).where("page = 'NextSong'")
    bad_plays = plays.where("ts IS NULL OR userId IS NULL OR userId = ''").count()
    assert rejects.where("table_name = 'songplays'").count() == bad_plays
    assert rules <= {("songs", "song_id_not_null"), ("artists", "artist_id_not_null"),
                     ("songplays", "start_time_not_null"), ("songplays", "user_id_not_null")}


def test_session_lookups_rerun_and_quoting(spark):
    root = data_dir(ROOT)
    out = new_run_dir(spark, "lookups_test")
    first = pipelines.build_session_lookups(spark, out, t.listen_csv(spark, root)).collect()
    second = pipelines.build_session_lookups(spark, out, t.listen_csv(spark, root)).collect()
    assert first == second
    part = sorted(glob.glob(os.path.join(_local(out), "event_extract", "part-*.csv")))[0]
    with open(part, encoding="utf-8") as fh:
        header = fh.readline()
    assert header.startswith('"artist","firstName"')


def test_jdbc_export_round_trip(spark):
    root = data_dir(ROOT)
    _same(jobs.songplays_jdbc_export(spark, root), jobs.keyed_songplays(spark, root))


def test_song_match_report_counts(spark):
    root = data_dir(ROOT)
    got = {r.profile: r for r in jobs.song_match_report(spark, root).collect()}
    assert got["keyed"].facts == jobs.keyed_songplays(spark, root).count()
    assert got["warehouse"].facts == jobs.warehouse_songplays(spark, root).count()
    assert got["lake"].facts == jobs.lake_songplays(spark, root).count()
    assert got["lake"].plays == t.log_events(spark, root).where(F.col("page") == "NextSong").count()
    assert got["keyed"].plays == keyed.keyed_plays(t.log_events(spark, root)).count()


def test_keyed_load_in_parts_with_time_snapshots(spark, monkeypatch):
    monkeypatch.setattr(pipelines, "TIME_SNAPSHOT_EVERY", 2)
    root = data_dir(ROOT)
    target = new_run_dir(spark, "keyed_parts")
    events, songs_in = t.log_events(spark, root), t.song_records(spark, root)
    files = sorted(r.src_file for r in events.select("src_file").distinct().collect())
    pipelines.load_keyed_star(spark, target, events.where(F.lit(False)), songs_in)
    for part in (files[:10], files[10:25], files[25:40], files[40:]):
        pipelines.load_keyed_star(spark, target, events.where(F.col("src_file").isin(part)))

    def read(name):
        return pipelines.read_keyed_table(spark, target, name)

    _same(read("time"), jobs.keyed_time(spark, root))
    _same(read("users"), jobs.keyed_users(spark, root))
    _same(read("songplays"), jobs.keyed_songplays(spark, root))
    assert glob.glob(os.path.join(_local(target), "v*", "time_snapshot", "_SUCCESS"))
