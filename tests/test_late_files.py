"""Song and log files that arrive after a star was stored."""

import glob
import os

from pyspark.sql import functions as F

from starflow import jobs
from starflow.plans import backfill, pipelines
from starflow.sources import tables as t
from tests.conftest import data_dir
from tests.oracle import rows_of_spark


def test_late_songs_fill_facts_once(spark, tmp_path):
    root, star = data_dir("sf0.001"), str(tmp_path / "star")
    songs, events = t.song_records(spark, root), t.log_events(spark, root)
    early = F.crc32("src_file") % 2 == 0
    pipelines.load_keyed_star(spark, star, events, songs.where(early))
    before = {r.songplay_id: r.song_id for r in pipelines.read_keyed_table(spark, star, "songplays").collect()}
    filled = backfill.backfill_songs(spark, star, songs.where(~early), events)
    facts = backfill.facts_with_backfills(spark, star)
    rows = facts.collect()
    assert filled == sum(r.backfilled for r in rows) > 0
    assert all(r.song_id == before[r.songplay_id] for r in rows if before[r.songplay_id])
    matched = {r.songplay_id for r in jobs.keyed_songplays(spark, root).collect() if r.song_id}
    assert {r.songplay_id for r in rows if r.song_id} == matched
    assert backfill.backfill_songs(spark, star, songs.where(~early), events) == 0
    assert sorted(rows_of_spark(facts)) == sorted(rows_of_spark(backfill.facts_with_backfills(spark, star)))
    # Later loads go on from the filled star.
    pipelines.load_keyed_star(spark, star, events)
    assert backfill.facts_with_backfills(spark, star).count() == 2 * len(rows)
