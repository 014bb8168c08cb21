"""One listening history from all deliveries of the activity log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.functions.text import blank_to_null, user_id_of
from starflow.functions.time import from_epoch_millis
from starflow.plans.common import filter_plays


def unified_plays(log_events: DataFrame, staged_events: DataFrame, typed_csv: DataFrame) -> DataFrame:
    """The distinct plays of each delivery, with the same columns and types.

    Lines delivered twice count once; a play that two deliveries hold stays two
    rows, told apart by ``delivery``. Empty texts are NULL.
    """
    deliveries = {
        "log": log_events.withColumns({"userId": user_id_of("userId"), "ts": from_epoch_millis("ts")}),
        "log_text": staged_events,
        "csv": typed_csv.withColumn("ts", from_epoch_millis("ts")),
    }
    rows = [filter_plays(events).where("userId IS NOT NULL").select(
        F.lit(name).alias("delivery"), F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id"),
        F.col("itemInSession").cast("bigint").alias("item_in_session"), F.col("ts").alias("played_at"),
        blank_to_null("song").alias("song"), blank_to_null("artist").alias("artist"), "length",
        blank_to_null("level").alias("level"), blank_to_null("location").alias("location"))
        for name, events in deliveries.items()]
    return reduce(DataFrame.unionByName, rows).distinct()


def unified_plays_sql(staged_events: str, typed_csv: str) -> str:
    """The same result in SQL, from the SQL of the two typed deliveries."""
    columns = """sessionId AS session_id, CAST(itemInSession AS BIGINT) AS item_in_session, {} AS played_at,
  nullif(song, '') AS song, nullif(artist, '') AS artist, length, nullif(level, '') AS level,
  nullif(location, '') AS location"""
    millis = columns.format("make_timestamp(ts * 1000)")
    return f"""
SELECT DISTINCT 'log' AS delivery, CAST(userId AS BIGINT) AS user_id, {millis}
FROM log_events WHERE page = 'NextSong' AND userId <> ''
UNION ALL SELECT DISTINCT 'log_text', userId, {columns.format('ts')}
FROM ({staged_events}) WHERE page = 'NextSong' AND userId IS NOT NULL
UNION ALL SELECT DISTINCT 'csv', userId, {millis}
FROM ({typed_csv}) WHERE page = 'NextSong' AND userId IS NOT NULL
"""
