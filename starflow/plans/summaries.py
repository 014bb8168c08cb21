"""Summaries of the play facts for finance and dashboards.

Each first reduces the facts to one row per group it needs, so what is shuffled
again grows with listeners and songs, not with plays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starflow.functions.text import has_user
from starflow.plans.common import filter_plays
from starflow.sources.tables import LOG_COLUMNS

CUBE_DIMENSIONS = ["month", "level", "gender", "song_year"]


def artist_payout_shares(songplays: DataFrame) -> DataFrame:
    """Each artist's part of a month's paid listening under two payout models.

    Every paying listener brings one unit a month. By listener, the unit goes to
    the artists that this listener played, in proportion to the plays; pooled, all units
    go to all artists in proportion to all plays. Plays without a catalog match share
    like an artist of their own, with a NULL id.
    """
    month = ["year", "month"]
    played = (songplays.where("level = 'paid'")
              .groupBy(F.year("start_time").alias("year"), F.month("start_time").alias("month"), "user_id", "artist_id")
              .agg(F.count(F.lit(1)).alias("n"))
              .withColumn("all", F.sum("n").over(Window.partitionBy(*month, "user_id"))))
    artists = played.groupBy(*month, "artist_id").agg(
        F.sum("n").alias("plays"), F.count(F.lit(1)).alias("listeners"),
        F.sum(F.col("n") / F.col("all")).alias("listener_share"))
    months = played.groupBy(*month).agg(F.sum("n").alias("month_plays"),
                                        F.count_distinct("user_id").alias("month_listeners"))
    return artists.join(months, month).select(
        *month, "artist_id", "plays", "listeners", "listener_share",
        (F.col("plays") / F.col("month_plays") * F.col("month_listeners")).alias("pooled_share"))


def listening_cube(songplays: DataFrame, users: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays, listeners and songs by month, level, gender and song year, with all subtotals.

    ``grouped_by`` names the dimensions of a row; the others are NULL in it.
    """
    facts = (songplays.groupBy(F.trunc("start_time", "month").alias("month"), "level", "user_id", "song_id")
             .agg(F.count(F.lit(1)).alias("plays"))
             .join(users.select("user_id", "gender"), "user_id", "left")
             .join(songs.select("song_id", F.col("year").alias("song_year")), "song_id", "left"))

    measures = {"plays": F.sum("plays"), "listeners": F.count_distinct("user_id"), "songs": F.count_distinct("song_id")}

    def cube(rows: DataFrame, measure: str) -> DataFrame:
        values = [measures[m] if m == measure else F.lit(0).cast("bigint") for m in measures]
        return rows.cube(*CUBE_DIMENSIONS).agg(
            F.grouping_id().alias("left_out"), *[v.alias(m) for m, v in zip(measures, values)])

    # One cube per measure: each starts from the few rows that its own count needs.
    parts = [cube(facts.groupBy(*CUBE_DIMENSIONS).agg(F.sum("plays").alias("plays")), "plays"),
             cube(facts.select(*CUBE_DIMENSIONS, "user_id").distinct(), "listeners"),
             cube(facts.select(*CUBE_DIMENSIONS, "song_id").distinct(), "songs")]
    names = [F.when(F.col("left_out").bitwiseAND(8 >> i) == 0, F.lit(d)) for i, d in enumerate(CUBE_DIMENSIONS)]
    return (parts[0].unionByName(parts[1]).unionByName(parts[2])
            .groupBy("left_out", *CUBE_DIMENSIONS).agg(*[F.sum(m).alias(m) for m in measures])
            .select(F.concat_ws(",", *names).alias("grouped_by"), *CUBE_DIMENSIONS, *measures))


def _day(ms: str) -> Column:
    return F.to_date(F.timestamp_millis(ms))


def restated_daily_plays(events: DataFrame) -> DataFrame:
    """Each day's plays and listeners as they were known on every date that brought news.

    A play is known from the first delivery of its log line on.
    """
    plays = (filter_plays(events).where(F.col("ts").isNotNull() & has_user("userId"))
             .groupBy(*LOG_COLUMNS).agg(F.to_date(F.min("src_mtime")).alias("known_on")))
    heard = (plays.groupBy(_day("ts").alias("play_day"), "known_on", "userId").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("since", F.min("known_on").over(Window.partitionBy("play_day", "userId"))))
    news = heard.groupBy("play_day", "known_on").agg(
        F.sum("n").alias("new_plays"), F.count_if(F.col("since") == F.col("known_on")).alias("new_listeners"))
    day = Window.partitionBy("play_day").orderBy("known_on")
    return news.select("play_day", "known_on", "new_plays", F.sum("new_plays").over(day).alias("plays"),
                       F.sum("new_listeners").over(day).alias("listeners"),
                       F.lead("known_on").over(day).isNull().alias("is_latest"))


def artist_payout_shares_sql(songplays: str) -> str:
    """The same result in SQL; ``songplays`` is the SQL of the facts."""
    return f"""
WITH f AS (SELECT year(start_time) AS year, month(start_time) AS month, user_id, artist_id
           FROM ({songplays}) WHERE level = 'paid'),
u AS (SELECT year, month, user_id, count(*) AS n FROM f GROUP BY ALL),
m AS (SELECT year, month, sum(n) AS n, count(*) AS listeners FROM u GROUP BY ALL)
SELECT CAST(f.year AS INTEGER) AS year, CAST(f.month AS INTEGER) AS month, f.artist_id, count(*) AS plays,
       count(DISTINCT f.user_id) AS listeners, sum(1.0::DOUBLE / u.n) AS listener_share,
       count(*)::DOUBLE / any_value(m.n) * any_value(m.listeners) AS pooled_share
FROM f JOIN u USING (year, month, user_id) JOIN m ON m.year = f.year AND m.month = f.month
GROUP BY f.year, f.month, f.artist_id
"""


def listening_cube_sql(songplays: str, users: str, songs: str) -> str:
    """The same result in SQL, from the SQL of the facts, users and songs."""
    return f"""
WITH f AS (
  SELECT CAST(date_trunc('month', p.start_time) AS DATE) AS month, p.level, u.gender, s.year AS song_year,
         p.user_id, p.song_id
  FROM ({songplays}) p LEFT JOIN ({users}) u ON u.user_id = p.user_id LEFT JOIN ({songs}) s ON s.song_id = p.song_id
)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(level) = 0 THEN 'level' END,
                 CASE WHEN grouping(gender) = 0 THEN 'gender' END,
                 CASE WHEN grouping(song_year) = 0 THEN 'song_year' END) AS grouped_by,
       month, level, gender, song_year, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       count(DISTINCT song_id) AS songs
FROM f GROUP BY CUBE (month, level, gender, song_year) HAVING count(*) > 0
"""


RESTATED_DAILY_PLAYS_SQL = """
WITH p AS (
  SELECT CAST(min(src_mtime) AS DATE) AS k, CAST(make_timestamp(ts * 1000) AS DATE) AS d, userId AS u
  FROM log_events WHERE page = 'NextSong' AND ts IS NOT NULL AND userId <> ''
  GROUP BY artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page,
           registration, sessionId, song, status, ts, userAgent, userId
), n AS (SELECT d, k, count(*) AS new_plays FROM p GROUP BY d, k)
SELECT n.d AS play_day, n.k AS known_on, n.new_plays, count(*) AS plays, count(DISTINCT p.u) AS listeners,
       n.k = (SELECT max(k) FROM n x WHERE x.d = n.d) AS is_latest
FROM n JOIN p ON p.d = n.d AND p.k <= n.k GROUP BY n.d, n.k, n.new_plays
"""
