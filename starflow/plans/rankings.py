"""Rankings and co-occurrence over keyed facts: top songs and artists,
unmatched titles, weekly artist trends and co-listened song pairs.

Top-k lists use ``row_number() <= k`` per group (planned as a partial
``WindowGroupLimit`` before the shuffle) or a global ``orderBy().limit()``
(a per-partition top-k then a merge), never a full sort of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starflow.functions.text import user_id_of
from starflow.functions.time import week_start
from starflow.plans import keyed
from starflow.plans.common import keyed_plays


def top_songs_monthly(songplays: DataFrame, songs: DataFrame, k: int = 10) -> DataFrame:
    counts = (songplays.where(F.col("song_id").isNotNull())
              .groupBy(F.year("start_time").alias("year"), F.month("start_time").alias("month"),
                       "song_id")
              .agg(F.count(F.lit(1)).alias("plays")))
    w = Window.partitionBy("year", "month").orderBy(F.col("plays").desc(), F.col("song_id"))
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.join(songs.select("song_id", "title"), "song_id", "left").select(
        "year", "month", "rank", "song_id", "title", "plays")


def top_artists_by_listeners(songplays: DataFrame, artists: DataFrame, k: int = 50) -> DataFrame:
    counts = (songplays.where(F.col("artist_id").isNotNull()).groupBy("artist_id")
              .agg(F.count_distinct("user_id").alias("listeners"),
                   F.count(F.lit(1)).alias("plays")))
    order = [F.col("listeners").desc(), F.col("plays").desc(), F.col("artist_id")]
    top = counts.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.join(artists.select("artist_id", "name"), "artist_id", "left").select(
        "rank", "artist_id", "name", "listeners", "plays")


def unmatched_play_titles(events: DataFrame, songs: DataFrame, artists: DataFrame,
                          k: int = 100) -> DataFrame:
    """The (song, artist) names most often played without a catalog match."""
    plays = keyed.match_plays(keyed_plays(events), keyed.song_candidates(songs, artists))
    misses = plays.where(F.col("song_id").isNull())
    counts = (misses.groupBy("song", "artist")
              .agg(F.count(F.lit(1)).alias("plays"),
                   F.count_distinct(user_id_of("userId")).alias("listeners")))
    order = [F.col("plays").desc(), F.col("song").asc_nulls_first(), F.col("artist").asc_nulls_first()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "song", "artist", "plays", "listeners")


def artist_weekly_trend(songplays: DataFrame) -> DataFrame:
    """Weekly plays per artist and the change from the week before."""
    weekly = (songplays.where(F.col("artist_id").isNotNull())
              .groupBy("artist_id", week_start("start_time").alias("week_start"))
              .agg(F.count(F.lit(1)).alias("plays")))
    prev = weekly.select("artist_id", F.date_add("week_start", 7).alias("week_start"),
                         F.col("plays").alias("previous_plays"))
    out = weekly.join(prev, ["artist_id", "week_start"], "left")
    prev_plays = F.coalesce("previous_plays", F.lit(0)).cast("bigint")
    return out.select("artist_id", "week_start", "plays", prev_plays.alias("previous_plays"),
                      (F.col("plays") - prev_plays).alias("change"))


def co_listened_song_pairs(songplays: DataFrame, min_sessions: int = 2) -> DataFrame:
    """Song pairs played in at least ``min_sessions`` common sessions.

    Only songs heard in at least ``min_sessions`` sessions can be in a pair,
    so the others are dropped before pairs are formed inside each session.
    The self-join on session relies on AQE's skew-join split for a session
    with very many songs; pair counts are pre-aggregated map-side.
    """
    s = (songplays.where(F.col("song_id").isNotNull() & F.col("session_id").isNotNull())
         .select("session_id", "song_id").distinct())
    frequent = (s.groupBy("song_id").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") >= min_sessions).select("song_id"))
    s = s.join(frequent, "song_id", "left_semi")
    a = s.select("session_id", F.col("song_id").alias("song_a"))
    b = s.select("session_id", F.col("song_id").alias("song_b"))
    pairs = a.join(b, "session_id").where(F.col("song_a") < F.col("song_b"))
    return (pairs.groupBy("song_a", "song_b").agg(F.count(F.lit(1)).alias("sessions"))
            .where(F.col("sessions") >= min_sessions))


_SONGPLAYS = "(" + keyed.KEYED_SONGPLAYS_SQL + ")"

TOP_SONGS_MONTHLY_SQL = """
WITH c AS (SELECT CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month,
                  song_id, count(*) AS plays
           FROM """ + _SONGPLAYS + """ WHERE song_id IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year, month ORDER BY plays DESC, song_id) AS INTEGER) AS rank FROM c)
SELECT r.year, r.month, r.rank, r.song_id, s.title, r.plays
FROM r LEFT JOIN (""" + keyed.KEYED_SONGS_SQL + """) s USING (song_id) WHERE r.rank <= 10
"""

TOP_ARTISTS_BY_LISTENERS_SQL = """
WITH c AS (SELECT artist_id, count(DISTINCT user_id) AS listeners, count(*) AS plays
           FROM """ + _SONGPLAYS + """ WHERE artist_id IS NOT NULL GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY listeners DESC, plays DESC, artist_id) AS INTEGER) AS rank FROM c)
SELECT r.rank, r.artist_id, a.name, r.listeners, r.plays
FROM r LEFT JOIN (""" + keyed.KEYED_ARTISTS_SQL + """) a USING (artist_id) WHERE r.rank <= 50
"""

UNMATCHED_PLAY_TITLES_SQL = """
WITH p AS (SELECT * FROM log_events
           WHERE page = 'NextSong' AND ts IS NOT NULL AND userId IS NOT NULL AND userId <> ''),
songs AS (""" + keyed.KEYED_SONGS_SQL + """), artists AS (""" + keyed.KEYED_ARTISTS_SQL + """),
cand AS (SELECT DISTINCT s.title, a.name, s.duration FROM songs s JOIN artists a USING (artist_id)),
m AS (SELECT p.* FROM p LEFT JOIN cand c ON c.title = p.song AND c.name = p.artist AND c.duration = p.length
      WHERE c.title IS NULL),
g AS (SELECT song, artist, count(*) AS plays, count(DISTINCT CAST(userId AS BIGINT)) AS listeners FROM m GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY plays DESC, song ASC NULLS FIRST, artist ASC NULLS FIRST) AS INTEGER) AS rank FROM g)
SELECT rank, song, artist, plays, listeners FROM r WHERE rank <= 100
"""

ARTIST_WEEKLY_TREND_SQL = """
WITH w AS (SELECT artist_id, CAST(date_trunc('week', start_time) AS DATE) AS week_start, count(*) AS plays
           FROM """ + _SONGPLAYS + """ WHERE artist_id IS NOT NULL GROUP BY 1, 2)
SELECT w.artist_id, w.week_start, w.plays, coalesce(p.plays, 0) AS previous_plays,
       w.plays - coalesce(p.plays, 0) AS change
FROM w LEFT JOIN w p ON p.artist_id = w.artist_id AND p.week_start + 7 = w.week_start
"""

CO_LISTENED_SONG_PAIRS_SQL = """
WITH s AS (SELECT DISTINCT session_id, song_id FROM """ + _SONGPLAYS + """
           WHERE song_id IS NOT NULL AND session_id IS NOT NULL)
SELECT a.song_id AS song_a, b.song_id AS song_b, count(*) AS sessions
FROM s a JOIN s b ON a.session_id = b.session_id AND a.song_id < b.song_id
GROUP BY 1, 2 HAVING count(*) >= 2
"""
