"""Catalog songs for plays that miss the catalog by a detail.

A play is matched exactly by title, artist name and length. This report takes
the plays without a match and compares again more loosely: letter case and
spaces do not count, an artist may go by any name of a semicolon-joined list,
and the length may be slightly off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow.plans.common import keyed_plays
from starflow.plans.keyed import song_candidates

LENGTH_TOLERANCE = 0.01


def normalized(text: Column | str) -> Column:
    """Lower case, no outer spaces, runs of spaces as one."""
    return F.trim(F.regexp_replace(F.lower(text), " +", " "))


def unmatched_play_repairs(events: DataFrame, songs: DataFrame, artists: DataFrame,
                           tolerance: float = LENGTH_TOLERANCE) -> DataFrame:
    """One row per (song, artist, length) without an exact match but with candidates.

    Lengths within the tolerance lie in the same or in neighbouring buckets of
    twice its width, so the join needs no range condition: each song is offered
    in three buckets and each play looks in one.
    """
    played = (keyed_plays(events).where("song IS NOT NULL AND artist IS NOT NULL AND length IS NOT NULL")
              .groupBy("song", "artist", "length").agg(F.count(F.lit(1)).alias("plays")))
    exact = song_candidates(songs, artists)
    missed = played.join(exact, (F.col("song") == exact["_title"]) & (F.col("artist") == exact["_name"])
                         & (F.col("length") == exact["_duration"]), "left_anti")

    bucket = lambda seconds: F.floor(F.col(seconds) / (2 * tolerance))
    names = F.array_distinct(F.transform(F.concat(F.array("name"), F.split("name", ";")), normalized))
    catalog = (songs.join(artists.select("artist_id", "name"), "artist_id")
               .select("song_id", "artist_id", "duration", normalized("title").alias("title_key"),
                       F.explode(names).alias("artist_key"))
               .withColumn("near", F.explode(F.sequence(bucket("duration") - 1, bucket("duration") + 1)))
               .where("title_key <> '' AND artist_key <> ''"))
    missed = (missed.withColumn("title_key", normalized("song")).withColumn("artist_key", normalized("artist"))
              .withColumn("near", bucket("length")))
    off = F.abs(F.col("duration") - F.col("length"))
    # Lengths have at most five decimals; rounding keeps equal distances equal.
    best = F.min(F.struct(F.round(off, 7).alias("off"), "song_id", "artist_id"))
    return (missed.join(catalog, ["title_key", "artist_key", "near"]).where(F.round(off, 7) <= tolerance)
            .groupBy("song", "artist", "length")
            .agg(F.first("plays").alias("plays"), F.count(F.lit(1)).alias("candidates"), best.alias("best"))
            .select("song", "artist", "length", "plays", "candidates", "best.song_id", "best.artist_id"))


def _key(column: str) -> str:
    return f"trim(regexp_replace(lower({column}), ' +', ' ', 'g'), ' ')"


def repairs_sql(songplays_sql: str, songs_sql: str, artists_sql: str) -> str:
    """The same report over the facts, songs and artists that the statements give."""
    return f"""
WITH facts AS ({songplays_sql}),
logged AS (SELECT row_number() OVER (ORDER BY src_file, src_line) AS songplay_id, song, artist, length
           FROM log_events WHERE page = 'NextSong' AND ts IS NOT NULL AND userId IS NOT NULL AND userId <> ''),
missed AS (SELECT song, artist, length, count(*) AS plays FROM logged JOIN facts USING (songplay_id)
           WHERE song_id IS NULL AND song IS NOT NULL AND artist IS NOT NULL AND length IS NOT NULL
           GROUP BY song, artist, length),
names AS (SELECT s.song_id, s.artist_id, s.title, s.duration, unnest(list_concat([a.name], string_split(a.name, ';'))) AS name
          FROM ({songs_sql}) s JOIN ({artists_sql}) a USING (artist_id)),
cat AS (SELECT DISTINCT song_id, artist_id, duration, {_key('title')} AS tk, {_key('name')} AS ak FROM names)
SELECT m.song, m.artist, m.length, max(m.plays) AS plays, count(*) AS candidates,
       arg_min(c.song_id, (round(abs(c.duration - m.length), 7), c.song_id)) AS song_id,
       arg_min(c.artist_id, (round(abs(c.duration - m.length), 7), c.song_id)) AS artist_id
FROM missed m JOIN cat c ON c.tk = {_key('m.song')} AND c.ak = {_key('m.artist')} AND c.tk <> '' AND c.ak <> ''
 AND round(abs(c.duration - m.length), 7) <= 0.01
GROUP BY m.song, m.artist, m.length
"""
