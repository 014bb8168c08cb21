"""The input tables of a data set folder, read as Parquet.

Each folder holds one Parquet table per input: ``song_records`` (one row
per song-file record), ``log_events`` (typed activity log lines),
``log_lines`` (raw JSON text lines of a second log delivery),
``listen_csv`` (an all-text CSV export of activity) and ``json_paths``
(the column map for staging raw lines). Reads are lazy, so column pruning
and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starflow.session import use_utc

SONG_RECORDS = "song_records"
LOG_EVENTS = "log_events"
LOG_LINES = "log_lines"
LISTEN_CSV = "listen_csv"
JSON_PATHS = "json_paths"

# The 18 activity-log columns, in log order.
LOG_COLUMNS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName",
    "length", "level", "location", "method", "page", "registration",
    "sessionId", "song", "status", "ts", "userAgent", "userId",
]

# The 17 CSV export columns (the log columns without userAgent).
CSV_COLUMNS = [c for c in LOG_COLUMNS if c != "userAgent"]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def song_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SONG_RECORDS)


def log_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LOG_EVENTS)


def log_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LOG_LINES)


def listen_csv(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LISTEN_CSV)


def json_paths(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, JSON_PATHS)
