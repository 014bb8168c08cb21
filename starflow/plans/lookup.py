"""Query-shaped lookup tables from the CSV activity export.

The extract keeps the 11 text columns of rows that name an artist. Each
lookup table keeps one row per full key (last arrival wins, like an
overwrite on the primary key) and is stored clustered by its partition key
and sorted by its clustering key, so the three questions it serves are
single-key reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.functions.text import integer_key, null_to_blank, number_or_null
from starflow.operators.dedup import last_per_key
from starflow.plans.common import ARRIVAL

EXTRACT_COLUMNS = ["artist", "firstName", "gender", "itemInSession", "lastName", "length",
                   "level", "location", "sessionId", "song", "userId"]

# (table, partition key, clustering key) of each lookup table.
SESSION_ITEMS_KEYS = (["session_id"], ["item_in_session"])
SESSION_USERS_KEYS = (["user_id", "session_id"], ["item_in_session"])
SONG_LISTENERS_KEYS = (["song_title"], ["user_id"])


def event_extract(listen_csv: DataFrame, keep_order: bool = False) -> DataFrame:
    """Rows whose artist is neither NULL nor empty; 11 text columns, NULL as ''.

    With ``keep_order`` the source position (src_file, src_line) is carried
    for the last-wins lookup tables.
    """
    rows = listen_csv.where(F.col("artist").isNotNull() & (F.col("artist") != ""))
    cols = [null_to_blank(c).alias(c) for c in EXTRACT_COLUMNS]
    return rows.select(*cols, *(ARRIVAL if keep_order else []))


def session_items(extract: DataFrame) -> DataFrame:
    rows = extract.select(integer_key("sessionId", "bigint").alias("session_id"),
                          integer_key("itemInSession", "int").alias("item_in_session"),
                          "artist", F.col("song").alias("song_title"),
                          number_or_null("length", "float").alias("length"), *ARRIVAL)
    rows = rows.where(F.col("session_id").isNotNull() & F.col("item_in_session").isNotNull())
    return last_per_key(rows, ["session_id", "item_in_session"], ARRIVAL).select(
        "session_id", "item_in_session", "artist", "song_title", "length")


def session_users(extract: DataFrame) -> DataFrame:
    rows = extract.select(integer_key("userId", "bigint").alias("user_id"),
                          integer_key("sessionId", "bigint").alias("session_id"),
                          integer_key("itemInSession", "int").alias("item_in_session"),
                          "artist", F.col("song").alias("song_title"),
                          F.col("firstName").alias("user_first_name"),
                          F.col("lastName").alias("user_last_name"), *ARRIVAL)
    rows = rows.where(F.col("user_id").isNotNull() & F.col("session_id").isNotNull()
                      & F.col("item_in_session").isNotNull())
    return last_per_key(rows, ["user_id", "session_id", "item_in_session"], ARRIVAL).select(
        "user_id", "session_id", "item_in_session", "artist", "song_title",
        "user_first_name", "user_last_name")


def song_listeners(extract: DataFrame) -> DataFrame:
    rows = extract.select(F.col("song").alias("song_title"),
                          integer_key("userId", "bigint").alias("user_id"),
                          F.col("firstName").alias("user_first_name"),
                          F.col("lastName").alias("user_last_name"), *ARRIVAL)
    rows = rows.where(F.col("user_id").isNotNull())
    return last_per_key(rows, ["song_title", "user_id"], ARRIVAL).select(
        "song_title", "user_id", "user_first_name", "user_last_name")


def non_integer_keys(extract: DataFrame) -> DataFrame:
    """Extract rows whose userId, sessionId or itemInSession is not a decimal integer."""
    checks = {c: integer_key(c).isNull() for c in ("userId", "sessionId", "itemInSession")}
    bad = F.array_compact(F.array(*[F.when(v, F.lit(c)) for c, v in checks.items()]))
    return (extract.withColumn("bad_columns", bad).where(F.size("bad_columns") > 0)
            .select(*ARRIVAL, "userId", "sessionId", "itemInSession", "bad_columns"))


def song_at_session_item(items: DataFrame, session_id: int, item_in_session: int) -> DataFrame:
    return (items.where((F.col("session_id") == F.lit(session_id))
                        & (F.col("item_in_session") == F.lit(item_in_session)))
            .select("artist", "song_title", "length"))


def session_playlist(users: DataFrame, user_id: int, session_id: int) -> DataFrame:
    return (users.where((F.col("user_id") == F.lit(user_id))
                        & (F.col("session_id") == F.lit(session_id)))
            .orderBy("item_in_session")
            .select("artist", "song_title", "user_first_name", "user_last_name"))


def listeners_of_song(listeners: DataFrame, title: str) -> DataFrame:
    return (listeners.where(F.col("song_title") == F.lit(title))
            .orderBy("user_id").select("user_first_name", "user_last_name"))


EVENT_EXTRACT_SQL = """
SELECT coalesce(artist, '') AS artist, coalesce(firstName, '') AS firstName,
       coalesce(gender, '') AS gender, coalesce(itemInSession, '') AS itemInSession,
       coalesce(lastName, '') AS lastName, coalesce(length, '') AS length,
       coalesce(level, '') AS level, coalesce(location, '') AS location,
       coalesce(sessionId, '') AS sessionId, coalesce(song, '') AS song,
       coalesce(userId, '') AS userId
FROM listen_csv WHERE artist IS NOT NULL AND artist <> ''
"""

_EXTRACT_ORDERED = """
SELECT *, CASE WHEN regexp_full_match(sessionId, '[+-]?[0-9]+') THEN TRY_CAST(sessionId AS BIGINT) END AS sid,
          CASE WHEN regexp_full_match(itemInSession, '[+-]?[0-9]+') THEN TRY_CAST(itemInSession AS INTEGER) END AS item,
          CASE WHEN regexp_full_match(userId, '[+-]?[0-9]+') THEN TRY_CAST(userId AS BIGINT) END AS uid
FROM listen_csv WHERE artist IS NOT NULL AND artist <> ''
"""

SESSION_ITEMS_SQL = """
WITH e AS (""" + _EXTRACT_ORDERED + """), r AS (
  SELECT *, row_number() OVER (PARTITION BY sid, item ORDER BY src_file DESC, src_line DESC) AS rn
  FROM e WHERE sid IS NOT NULL AND item IS NOT NULL
)
SELECT sid AS session_id, item AS item_in_session, coalesce(artist, '') AS artist,
       coalesce(song, '') AS song_title,
       CASE WHEN regexp_full_match(trim(length), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trim(length) AS FLOAT) END AS length
FROM r WHERE rn = 1
"""

SESSION_USERS_SQL = """
WITH e AS (""" + _EXTRACT_ORDERED + """), r AS (
  SELECT *, row_number() OVER (PARTITION BY uid, sid, item ORDER BY src_file DESC, src_line DESC) AS rn
  FROM e WHERE uid IS NOT NULL AND sid IS NOT NULL AND item IS NOT NULL
)
SELECT uid AS user_id, sid AS session_id, item AS item_in_session, coalesce(artist, '') AS artist,
       coalesce(song, '') AS song_title, coalesce(firstName, '') AS user_first_name,
       coalesce(lastName, '') AS user_last_name
FROM r WHERE rn = 1
"""

SONG_LISTENERS_SQL = """
WITH e AS (""" + _EXTRACT_ORDERED + """), r AS (
  SELECT *, row_number() OVER (PARTITION BY coalesce(song, ''), uid ORDER BY src_file DESC, src_line DESC) AS rn
  FROM e WHERE uid IS NOT NULL
)
SELECT coalesce(song, '') AS song_title, uid AS user_id, coalesce(firstName, '') AS user_first_name,
       coalesce(lastName, '') AS user_last_name
FROM r WHERE rn = 1
"""

SONG_AT_SESSION_ITEM_SQL = """
SELECT artist, song_title, length FROM (""" + SESSION_ITEMS_SQL + """)
WHERE session_id = 338 AND item_in_session = 4
"""
