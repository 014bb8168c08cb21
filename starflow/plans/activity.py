"""Usage reports over the activity log: hourly and daily counts, sessions,
retention, subscription history and profile changes.

All day, hour and month boundaries are UTC. Distinct-user counts use
``count(DISTINCT ...)``, which Spark plans as a two-level aggregation with
map-side combine, so a heavy user or day does not land whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starflow.functions.text import has_user, region_code, user_id_of
from starflow.functions.time import from_epoch_millis, week_start
from starflow.operators.changes import change_points
from starflow.operators.dedup import first_per_key
from starflow.operators.sessions import gap_sessions
from starflow.plans.common import (ARRIVAL, COPY, copy_digest, distinct_log_rows, filter_plays, is_play, keyed_plays,
                                   with_copy_digests)
from starflow.sources.tables import LOG_COLUMNS

DAY_MS = 86_400_000
SESSION_GAP_MS = 1_800_000


def _user_or_null():
    return F.when(has_user("userId"), F.col("userId"))


def first_copies(events: DataFrame, *columns: str) -> DataFrame:
    """``columns`` and arrival of one row per group of rows equal in the 18 log
    columns: the first to arrive."""
    return first_per_key(with_copy_digests(events), COPY, ARRIVAL).select(*columns, *ARRIVAL)


def hourly_play_counts(events: DataFrame) -> DataFrame:
    plays = filter_plays(events).where(F.col("ts").isNotNull())
    return (plays.groupBy(F.date_trunc("hour", from_epoch_millis("ts")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.count_if(F.col("level") == "paid").cast("bigint").alias("paid_plays"),
                 F.count_distinct(_user_or_null()).alias("listeners")))


def daily_active_users(events: DataFrame) -> DataFrame:
    rows = events.where(F.col("ts").isNotNull() & has_user("userId"))
    return (rows.groupBy(F.to_date(from_epoch_millis("ts")).alias("day"))
            .agg(F.count_distinct("userId").alias("active_users"),
                 F.count_distinct(F.when(F.col("level") == "paid", F.col("userId"))).alias("paying_users"),
                 F.count_distinct(F.when(is_play(), F.col("userId"))).alias("playing_users"),
                 F.count_if(is_play()).cast("bigint").alias("plays")))


def page_counts_daily(events: DataFrame) -> DataFrame:
    rows = events.where(F.col("ts").isNotNull())
    return (rows.groupBy(F.to_date(from_epoch_millis("ts")).alias("day"), "page", "level")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct(_user_or_null()).alias("users")))


def plays_by_state(events: DataFrame) -> DataFrame:
    return (filter_plays(events).groupBy(region_code("location").alias("state"))
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.count_distinct(_user_or_null()).alias("listeners")))


def paid_conversions_monthly(events: DataFrame) -> DataFrame:
    rows = events.where(F.col("ts").isNotNull()
                        & F.col("page").isin("Submit Upgrade", "Submit Downgrade"))
    start = from_epoch_millis("ts")
    up = F.col("page") == "Submit Upgrade"
    down = F.col("page") == "Submit Downgrade"
    return (rows.groupBy(F.year(start).alias("year"), F.month(start).alias("month"))
            .agg(F.count_if(up).cast("bigint").alias("upgrades"),
                 F.count_distinct(F.when(up, _user_or_null())).alias("upgraded_users"),
                 F.count_if(down).cast("bigint").alias("downgrades"),
                 F.count_distinct(F.when(down, _user_or_null())).alias("downgraded_users")))


def session_summary(events: DataFrame) -> DataFrame:
    """One row per logged session id, repeated deliveries counted once."""
    rows = events.where(F.col("sessionId").isNotNull() & F.col("ts").isNotNull())
    played = [F.when(is_play(), F.col(c)).alias(c) for c in ("song", "artist", "length")]
    rows = distinct_log_rows(rows, F.col("sessionId").alias("session_id"), user_id_of("userId").alias("user_id"),
                             "ts", is_play().alias("play"), *played)
    return (rows.groupBy("session_id")
            .agg(F.min("user_id").alias("user_id"),
                 F.min("ts").alias("_s"), F.max("ts").alias("_e"),
                 F.count(F.lit(1)).alias("events"),
                 F.count_if("play").cast("bigint").alias("plays"),
                 F.count_distinct("song", "artist").alias("distinct_songs"),
                 F.coalesce(F.sum("length"), F.lit(0.0)).alias("listen_seconds"))
            .select("session_id", "user_id", from_epoch_millis("_s").alias("started_at"),
                    from_epoch_millis("_e").alias("ended_at"), "events", "plays",
                    "distinct_songs", "listen_seconds"))


def inactivity_sessions(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Per-user sessions split by more than ``gap_ms`` without events."""
    rows = distinct_log_rows(events.where(F.col("ts").isNotNull() & has_user("userId")),
                             user_id_of("userId").alias("user_id"), from_epoch_millis("ts").alias("ts"),
                             is_play().cast("int").alias("play"))
    return gap_sessions(rows, "user_id", "ts", gap_ms, {"events": F.lit(1), "plays": F.col("play")})


def listening_time_per_user_month(events: DataFrame) -> DataFrame:
    start = from_epoch_millis("ts")
    return (keyed_plays(events)
            .groupBy(user_id_of("userId").alias("user_id"), F.year(start).alias("year"),
                     F.month(start).alias("month"))
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.coalesce(F.sum("length"), F.lit(0.0)).alias("listen_seconds"),
                 F.count_distinct("song", "artist").alias("distinct_songs")))


def churned_users(events: DataFrame) -> DataFrame:
    """Users with a cancellation: when, at which level, and plays before it."""
    cancels = events.where((F.col("page") == "Cancellation Confirmation")
                           & F.col("ts").isNotNull() & has_user("userId"))
    rank = F.struct("ts", *ARRIVAL)
    first = (cancels.groupBy("userId")
             .agg(F.min_by(F.struct("ts", "level", "registration"), rank).alias("c"))
             .select("userId", F.col("c.ts").alias("cts"), F.col("c.level").alias("level"),
                     F.col("c.registration").alias("registration")))
    # Plays are reduced to counts per (user, ts) before meeting the churn rows,
    # so a heavy listener contributes one row per distinct timestamp.
    plays = (filter_plays(events).where(F.col("ts").isNotNull() & has_user("userId"))
             .groupBy("userId", "ts").agg(F.count(F.lit(1)).alias("n")))
    before = (plays.join(first.select("userId", F.col("cts").alias("_c")), "userId")
              .where(F.col("ts") < F.col("_c"))
              .groupBy("userId").agg(F.sum("n").alias("plays_before")))
    return (first.join(before, "userId", "left")
            .select(user_id_of("userId").alias("user_id"),
                    from_epoch_millis("cts").alias("churned_at"), "level",
                    F.coalesce("plays_before", F.lit(0)).cast("bigint").alias("plays_before"),
                    ((F.col("cts") - F.col("registration")) / F.lit(float(DAY_MS)))
                    .alias("days_registered")))


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Users of each first-activity week active again k weeks later."""
    days = (events.where(F.col("ts").isNotNull() & has_user("userId"))
            .select("userId", F.to_date(from_epoch_millis("ts")).alias("day")).distinct())
    cohorts = (days.groupBy("userId").agg(F.min("day").alias("first_day"))
               .select("userId", week_start("first_day").alias("cohort_week")))
    active = (days.join(cohorts, "userId")
              .select("userId", "cohort_week",
                      F.floor(F.datediff("day", "cohort_week") / 7).cast("int").alias("week_offset"))
              .distinct()
              .groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active_users")))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort_week").select(
        "cohort_week", "week_offset", "cohort_size", "active_users")


def user_level_history(events: DataFrame) -> DataFrame:
    """Validity intervals of each user's subscription level (type-2 history)."""
    rows = events.where(F.col("ts").isNotNull() & F.col("level").isNotNull() & has_user("userId"))
    # Copies share user and day, so both steps work on rows shuffled once.
    rows = (with_copy_digests(rows)
            .select(user_id_of("userId").alias("user_id"), F.floor(F.col("ts") / F.lit(DAY_MS)).alias("day"),
                    "level", "ts", *ARRIVAL, *COPY)
            .repartition("user_id", "day"))
    rows = first_per_key(rows, ["user_id", "day", *COPY], ARRIVAL).drop(*COPY)
    starts = change_points(rows, ["user_id"], ["ts", *ARRIVAL], "level", F.col("day"))
    nxt = Window.partitionBy("user_id").orderBy("ts", *ARRIVAL)
    return (starts.withColumn("_to", F.lead("ts").over(nxt))
            .select("user_id", "level", from_epoch_millis("ts").alias("valid_from"),
                    from_epoch_millis("_to").alias("valid_to"),
                    F.col("_to").isNull().alias("is_current")))


PROFILE_ATTRIBUTES = ["firstName", "lastName", "gender", "location"]


def user_profile_changes(events: DataFrame) -> DataFrame:
    """Each change of first name, last name, gender or location (NULLs skipped)."""
    rows = events.where(F.col("ts").isNotNull() & has_user("userId"))
    attrs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value"))
                      for a in PROFILE_ATTRIBUTES])
    long = (rows.select(user_id_of("userId").alias("user_id"), "ts", *ARRIVAL,
                        F.inline(attrs))
            .where(F.col("value").isNotNull()))
    bucket = F.floor(F.col("ts") / F.lit(DAY_MS))
    changes = change_points(long, ["user_id", "attribute"], ["ts", *ARRIVAL], "value", bucket)
    return (changes.where(~F.col("is_first"))
            .select("user_id", "attribute", from_epoch_millis("ts").alias("changed_at"),
                    F.col("prev_value").alias("old_value"), F.col("value").alias("new_value")))


def duplicate_event_report(events: DataFrame) -> DataFrame:
    """Groups of rows equal in the 18 log columns, with more than one row.

    Most rows have no copy. They go after one shuffle by a digest, and only the
    others are compared column by column.
    """
    alike = F.count(F.lit(1)).over(Window.partitionBy("_copy"))
    rows = events.select(*LOG_COLUMNS, "src_file", copy_digest().alias("_copy"))
    return (rows.withColumn("_alike", alike).where("_alike > 1").groupBy(*LOG_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("src_file").alias("files"))
            .where("copies > 1"))


def late_arrival_report(events: DataFrame) -> DataFrame:
    """Per log file: late lines, how late, and the file's arrival position."""
    file_date = F.to_date(F.regexp_extract("src_file", r"(\d{4}-\d{2}-\d{2})", 1))
    rows = events.select("src_file", "src_mtime", "ts", file_date.alias("file_date"))
    lag_days = F.datediff("file_date", F.to_date(from_epoch_millis("ts")))
    late = F.col("ts").isNotNull() & (lag_days > 0)
    files = (rows.groupBy("src_file", "file_date")
             .agg(F.count(F.lit(1)).alias("lines"),
                  F.count_if(late).cast("bigint").alias("late_lines"),
                  F.coalesce(F.max(F.when(late, lag_days)), F.lit(0)).cast("int").alias("max_late_days"),
                  F.max("src_mtime").alias("modified")))
    arrival = Window.orderBy("modified", "src_file")
    return files.withColumn("arrival_rank", F.row_number().over(arrival).cast("bigint")).select(
        "src_file", "file_date", "lines", "late_lines", "max_late_days", "modified", "arrival_rank")


def next_song_transitions(events: DataFrame) -> DataFrame:
    """Counts of (song, next song) within sessions, the input to playlist continuation."""
    plays = first_copies(filter_plays(events).where(F.col("ts").isNotNull() & F.col("sessionId").isNotNull()),
                         "sessionId", "ts", "itemInSession", "song", "artist")
    w = Window.partitionBy("sessionId").orderBy("ts", "itemInSession", *ARRIVAL)
    pairs = plays.select("sessionId", F.col("song").alias("from_song"),
                         F.col("artist").alias("from_artist"),
                         F.lead("song").over(w).alias("to_song"),
                         F.lead("artist").over(w).alias("to_artist"))
    pairs = pairs.where(F.col("from_song").isNotNull() & F.col("from_artist").isNotNull()
                        & F.col("to_song").isNotNull() & F.col("to_artist").isNotNull())
    return (pairs.groupBy("from_song", "from_artist", "to_song", "to_artist")
            .agg(F.count(F.lit(1)).alias("transitions"),
                 F.count_distinct("sessionId").alias("sessions")))


# ---- the same results as SQL (DuckDB), used by the tests ---------------------------

_TS = "make_timestamp(ts * 1000)"
_USER = "CASE WHEN userId <> '' THEN userId END"

HOURLY_PLAY_COUNTS_SQL = f"""
SELECT date_trunc('hour', {_TS}) AS hour_start, count(*) AS plays,
       count(*) FILTER (WHERE level = 'paid') AS paid_plays,
       count(DISTINCT {_USER}) AS listeners
FROM log_events WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY 1
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT CAST({_TS} AS DATE) AS day, count(DISTINCT userId) AS active_users,
       count(DISTINCT CASE WHEN level = 'paid' THEN userId END) AS paying_users,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN userId END) AS playing_users,
       count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM log_events WHERE ts IS NOT NULL AND userId <> '' GROUP BY 1
"""

PAGE_COUNTS_DAILY_SQL = f"""
SELECT CAST({_TS} AS DATE) AS day, page, level, count(*) AS events,
       count(DISTINCT {_USER}) AS users
FROM log_events WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""

PLAYS_BY_STATE_SQL = f"""
SELECT CASE WHEN strpos(location, ', ') > 0
            THEN regexp_extract(location, '^.*, (.*)$', 1, 's') END AS state,
       count(*) AS plays, count(DISTINCT {_USER}) AS listeners
FROM log_events WHERE page = 'NextSong' GROUP BY 1
"""

PAID_CONVERSIONS_MONTHLY_SQL = f"""
SELECT CAST(year({_TS}) AS INTEGER) AS year, CAST(month({_TS}) AS INTEGER) AS month,
       count(*) FILTER (WHERE page = 'Submit Upgrade') AS upgrades,
       count(DISTINCT CASE WHEN page = 'Submit Upgrade' THEN {_USER} END) AS upgraded_users,
       count(*) FILTER (WHERE page = 'Submit Downgrade') AS downgrades,
       count(DISTINCT CASE WHEN page = 'Submit Downgrade' THEN {_USER} END) AS downgraded_users
FROM log_events WHERE ts IS NOT NULL AND page IN ('Submit Upgrade', 'Submit Downgrade')
GROUP BY 1, 2
"""

_LOG_COLS = ", ".join(LOG_COLUMNS)

SESSION_SUMMARY_SQL = f"""
WITH d AS (SELECT DISTINCT {_LOG_COLS} FROM log_events
           WHERE sessionId IS NOT NULL AND ts IS NOT NULL)
SELECT sessionId AS session_id, min(CAST(nullif(userId, '') AS BIGINT)) AS user_id,
       make_timestamp(min(ts) * 1000) AS started_at, make_timestamp(max(ts) * 1000) AS ended_at,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT CASE WHEN page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
                           THEN (song, artist) END) AS distinct_songs,
       coalesce(sum(CASE WHEN page = 'NextSong' THEN length END), 0.0) AS listen_seconds
FROM d GROUP BY sessionId
"""

INACTIVITY_SESSIONS_SQL = f"""
WITH d AS (SELECT DISTINCT {_LOG_COLS} FROM log_events WHERE ts IS NOT NULL AND userId <> ''),
f AS (SELECT CAST(userId AS BIGINT) AS user_id, ts, page,
             CASE WHEN ts - lag(ts) OVER (PARTITION BY userId ORDER BY ts) <= 1800000 THEN 0 ELSE 1 END AS new
      FROM d),
s AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sno FROM f)
SELECT user_id, make_timestamp(min(ts) * 1000) AS session_start, make_timestamp(max(ts) * 1000) AS session_end,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM s GROUP BY user_id, sno
"""

LISTENING_TIME_PER_USER_MONTH_SQL = f"""
SELECT CAST(userId AS BIGINT) AS user_id, CAST(year({_TS}) AS INTEGER) AS year,
       CAST(month({_TS}) AS INTEGER) AS month, count(*) AS plays,
       coalesce(sum(length), 0.0) AS listen_seconds,
       count(DISTINCT CASE WHEN song IS NOT NULL AND artist IS NOT NULL THEN (song, artist) END) AS distinct_songs
FROM log_events WHERE page = 'NextSong' AND ts IS NOT NULL AND userId <> ''
GROUP BY 1, 2, 3
"""

CHURNED_USERS_SQL = """
WITH c AS (
  SELECT *, row_number() OVER (PARTITION BY userId ORDER BY ts, src_file, src_line) AS rn
  FROM log_events WHERE page = 'Cancellation Confirmation' AND ts IS NOT NULL AND userId <> ''
)
SELECT CAST(c.userId AS BIGINT) AS user_id, make_timestamp(c.ts * 1000) AS churned_at, c.level,
       (SELECT count(*) FROM log_events p WHERE p.userId = c.userId AND p.page = 'NextSong'
          AND p.ts < c.ts) AS plays_before,
       (c.ts - c.registration) / 86400000.0 AS days_registered
FROM c WHERE rn = 1
"""

RETENTION_COHORTS_SQL = f"""
WITH d AS (SELECT DISTINCT userId, CAST({_TS} AS DATE) AS day FROM log_events
           WHERE ts IS NOT NULL AND userId <> ''),
c AS (SELECT userId, CAST(date_trunc('week', min(day)) AS DATE) AS cohort_week FROM d GROUP BY userId),
a AS (SELECT DISTINCT d.userId, c.cohort_week,
             CAST(floor(datediff('day', c.cohort_week, d.day) / 7) AS INTEGER) AS week_offset
      FROM d JOIN c USING (userId)),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT a.cohort_week, a.week_offset, s.cohort_size, count(*) AS active_users
FROM a JOIN s USING (cohort_week) GROUP BY 1, 2, 3
"""

_FIRST_COPIES = f"""
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {_LOG_COLS} ORDER BY src_file, src_line) AS _c
               FROM log_events) WHERE _c = 1
"""

USER_LEVEL_HISTORY_SQL = f"""
WITH d AS (SELECT * FROM ({_FIRST_COPIES}) WHERE ts IS NOT NULL AND level IS NOT NULL AND userId <> ''),
o AS (SELECT CAST(userId AS BIGINT) AS user_id, level, ts, src_file, src_line,
             lag(level) OVER (PARTITION BY userId ORDER BY ts, src_file, src_line) AS prev
      FROM d),
r AS (SELECT * FROM o WHERE prev IS NULL OR prev <> level)
SELECT user_id, level, make_timestamp(ts * 1000) AS valid_from,
       make_timestamp(lead(ts) OVER (PARTITION BY user_id ORDER BY ts, src_file, src_line) * 1000) AS valid_to,
       lead(ts) OVER (PARTITION BY user_id ORDER BY ts, src_file, src_line) IS NULL AS is_current
FROM r
"""

USER_PROFILE_CHANGES_SQL = """
WITH l AS (
  SELECT CAST(userId AS BIGINT) AS user_id, ts, src_file, src_line, a.attribute, a.value
  FROM log_events,
       (VALUES ('firstName'), ('lastName'), ('gender'), ('location')) AS a0(attribute),
       LATERAL (SELECT a0.attribute, CASE a0.attribute WHEN 'firstName' THEN firstName
                 WHEN 'lastName' THEN lastName WHEN 'gender' THEN gender ELSE location END AS value) a
  WHERE ts IS NOT NULL AND userId <> ''
), v AS (
  SELECT *, lag(value) OVER (PARTITION BY user_id, attribute ORDER BY ts, src_file, src_line) AS prev
  FROM l WHERE value IS NOT NULL
)
SELECT user_id, attribute, make_timestamp(ts * 1000) AS changed_at, prev AS old_value, value AS new_value
FROM v WHERE prev IS NOT NULL AND prev <> value
"""

DUPLICATE_EVENT_REPORT_SQL = f"""
SELECT {_LOG_COLS}, count(*) AS copies, count(DISTINCT src_file) AS files
FROM log_events GROUP BY ALL HAVING count(*) > 1
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH r AS (SELECT src_file, src_mtime, ts,
                  CAST(regexp_extract(src_file, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE) AS file_date
           FROM log_events),
f AS (SELECT src_file, file_date, count(*) AS lines,
             count(*) FILTER (WHERE ts IS NOT NULL AND CAST({_TS} AS DATE) < file_date) AS late_lines,
             CAST(coalesce(max(CASE WHEN ts IS NOT NULL AND CAST({_TS} AS DATE) < file_date
                               THEN datediff('day', CAST({_TS} AS DATE), file_date) END), 0) AS INTEGER) AS max_late_days,
             max(src_mtime) AS modified
      FROM r GROUP BY 1, 2)
SELECT *, row_number() OVER (ORDER BY modified, src_file) AS arrival_rank FROM f
"""

NEXT_SONG_TRANSITIONS_SQL = f"""
WITH p AS (SELECT * FROM ({_FIRST_COPIES}) WHERE page = 'NextSong' AND ts IS NOT NULL AND sessionId IS NOT NULL),
n AS (SELECT sessionId, song AS from_song, artist AS from_artist,
             lead(song) OVER w AS to_song, lead(artist) OVER w AS to_artist
      FROM p WINDOW w AS (PARTITION BY sessionId ORDER BY ts, itemInSession, src_file, src_line))
SELECT from_song, from_artist, to_song, to_artist, count(*) AS transitions,
       count(DISTINCT sessionId) AS sessions
FROM n WHERE from_song IS NOT NULL AND from_artist IS NOT NULL AND to_song IS NOT NULL
  AND to_artist IS NOT NULL
GROUP BY 1, 2, 3, 4
"""
