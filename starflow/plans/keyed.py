"""The keyed star: first-wins dimensions and one fact per play.

Song files are read record 0 only; dimensions keep the first arrival per
key (arrival = (src_file, src_line)); the users dimension keeps names from
the first play and the level from the last; facts get dense ids 1..n in
arrival order and at most one catalog match, found by title, artist name
and exact duration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.functions.text import user_id_of
from starflow.functions.time import MONDAY_ZERO, from_epoch_millis, with_calendar
from starflow.operators.dedup import first_per_key
from starflow.operators.ids import dense_ids
from starflow.plans.common import ARRIVAL, keyed_plays

SONG_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]
ARTIST_COLUMNS = ["artist_id", "name", "location", "latitude", "longitude"]
USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]
TIME_COLUMNS = ["start_time", "hour", "day", "week", "month", "year", "weekday"]
SONGPLAY_COLUMNS = ["songplay_id", "start_time", "user_id", "level", "song_id",
                    "artist_id", "session_id", "location", "user_agent"]


def first_records(song_records: DataFrame) -> DataFrame:
    """Record 0 of each song file: the row with the smallest src_line per file."""
    return first_per_key(song_records, ["src_file"], ["src_line"])


def keyed_songs(song_records: DataFrame, order=ARRIVAL) -> DataFrame:
    cand = first_records(song_records).where(F.col("song_id").isNotNull())
    return first_per_key(cand, ["song_id"], order).select(*SONG_COLUMNS)


def keyed_artists(song_records: DataFrame, order=ARRIVAL) -> DataFrame:
    cand = first_records(song_records).where(F.col("artist_id").isNotNull())
    return first_per_key(cand, ["artist_id"], order).select(
        "artist_id", F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"))


def keyed_users(events: DataFrame, order=ARRIVAL) -> DataFrame:
    """One row per listener with a play: names from the first play, level from the last.

    A single aggregation: ``min_by``/``max_by`` on the arrival order, with
    map-side partial combine, so a heavy user is reduced before the shuffle.
    """
    rank = F.struct(*[F.col(c) for c in order])
    plays = keyed_plays(events)
    return (plays.groupBy(user_id_of("userId").alias("user_id"))
            .agg(F.min_by(F.struct("firstName", "lastName", "gender"), rank).alias("f"),
                 F.max_by(F.col("level"), rank).alias("level"))
            .select("user_id", F.col("f.firstName").alias("first_name"),
                    F.col("f.lastName").alias("last_name"),
                    F.col("f.gender").alias("gender"), "level"))


def keyed_time(events: DataFrame) -> DataFrame:
    ts = keyed_plays(events).select("ts").distinct()
    t = ts.select(from_epoch_millis("ts").alias("start_time"))
    return with_calendar(t, "start_time", MONDAY_ZERO).select(*TIME_COLUMNS)


def song_candidates(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """One catalog row per (title, artist name, duration): the smallest song_id.

    Songs joined to artists on artist_id; the reduction makes the fact
    lookup a many-to-one join that can never multiply plays.
    """
    joined = songs.join(artists.select("artist_id", "name"), "artist_id", "inner")
    return (joined.where(F.col("title").isNotNull() & F.col("name").isNotNull()
                         & F.col("duration").isNotNull())
            .groupBy("title", "name", "duration")
            .agg(F.min(F.struct("song_id", "artist_id")).alias("m"))
            .select(F.col("title").alias("_title"), F.col("name").alias("_name"),
                    F.col("duration").alias("_duration"),
                    F.col("m.song_id").alias("song_id"), F.col("m.artist_id").alias("artist_id")))


def match_plays(facts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Left lookup of one candidate per play on exact (song, artist, length)."""
    cond = ((facts["song"] == candidates["_title"]) & (facts["artist"] == candidates["_name"])
            & (facts["length"] == candidates["_duration"]))
    return facts.join(candidates, cond, "left")


def songplay_rows(plays: DataFrame, candidates: DataFrame) -> DataFrame:
    """Facts for plays that already carry ``songplay_id``."""
    return match_plays(plays, candidates).select(
        "songplay_id", from_epoch_millis("ts").alias("start_time"),
        user_id_of("userId").alias("user_id"), "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"), "location",
        F.col("userAgent").alias("user_agent"))


def keyed_songplays(events: DataFrame, songs: DataFrame, artists: DataFrame,
                    group_order=("src_file",), start: int = 1) -> DataFrame:
    """Exactly one fact per play; ids dense from ``start`` in arrival order."""
    plays = keyed_plays(events)
    plays = dense_ids(plays, list(group_order), "src_line", "songplay_id", start=start)
    return songplay_rows(plays, song_candidates(songs, artists))


KEYED_SONGS_SQL = """
WITH cand AS (
  SELECT r.* FROM song_records r
  JOIN (SELECT src_file, min(src_line) AS l FROM song_records GROUP BY src_file) f
    ON r.src_file = f.src_file AND r.src_line = f.l
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY src_file, src_line) AS rn
  FROM cand WHERE song_id IS NOT NULL
)
SELECT song_id, title, artist_id, year, duration FROM ranked WHERE rn = 1
"""

KEYED_ARTISTS_SQL = """
WITH cand AS (
  SELECT r.* FROM song_records r
  JOIN (SELECT src_file, min(src_line) AS l FROM song_records GROUP BY src_file) f
    ON r.src_file = f.src_file AND r.src_line = f.l
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY src_file, src_line) AS rn
  FROM cand WHERE artist_id IS NOT NULL
)
SELECT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM ranked WHERE rn = 1
"""

KEYED_USERS_SQL = """
WITH plays AS (
  SELECT * FROM log_events
  WHERE page = 'NextSong' AND ts IS NOT NULL AND userId IS NOT NULL AND userId <> ''
), firsts AS (
  SELECT *, row_number() OVER (PARTITION BY userId ORDER BY src_file, src_line) AS rf,
            row_number() OVER (PARTITION BY userId ORDER BY src_file DESC, src_line DESC) AS rl
  FROM plays
)
SELECT CAST(f.userId AS BIGINT) AS user_id, f.firstName AS first_name, f.lastName AS last_name,
       f.gender, l.level
FROM firsts f JOIN firsts l ON f.userId = l.userId AND l.rl = 1
WHERE f.rf = 1
"""

KEYED_TIME_SQL = """
SELECT start_time,
       CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(week(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year,
       CAST(isodow(start_time) - 1 AS INTEGER) AS weekday
FROM (SELECT DISTINCT make_timestamp(ts * 1000) AS start_time FROM log_events
      WHERE page = 'NextSong' AND ts IS NOT NULL AND userId IS NOT NULL AND userId <> '')
"""

KEYED_SONGPLAYS_SQL = """
WITH plays AS (
  SELECT *, row_number() OVER (ORDER BY src_file, src_line) AS songplay_id FROM log_events
  WHERE page = 'NextSong' AND ts IS NOT NULL AND userId IS NOT NULL AND userId <> ''
), songs AS (""" + KEYED_SONGS_SQL + """), artists AS (""" + KEYED_ARTISTS_SQL + """),
cand AS (
  SELECT s.title, a.name, s.duration, min(s.song_id) AS song_id,
         arg_min(s.artist_id, s.song_id) AS artist_id
  FROM songs s JOIN artists a ON s.artist_id = a.artist_id
  GROUP BY s.title, a.name, s.duration
)
SELECT CAST(p.songplay_id AS BIGINT) AS songplay_id, make_timestamp(p.ts * 1000) AS start_time,
       CAST(p.userId AS BIGINT) AS user_id, p.level, c.song_id, c.artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM plays p LEFT JOIN cand c
  ON c.title = p.song AND c.name = p.artist AND c.duration = p.length
"""
