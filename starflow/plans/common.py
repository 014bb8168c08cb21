"""Shared row selections over the activity log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow.functions.text import has_user
from starflow.sources.tables import LOG_COLUMNS

PLAY_PAGE = "NextSong"

# Arrival order of log and song rows: by file path, then line in the file.
ARRIVAL = ["src_file", "src_line"]
# Arrival order of a file stream: by file modification time, then path and line.
STREAM_ARRIVAL = ["src_mtime", "src_file", "src_line"]


def is_play(page_col: str = "page") -> Column:
    return F.col(page_col) == PLAY_PAGE


def filter_plays(events: DataFrame) -> DataFrame:
    """Rows of the page that marks a play (exact, case-sensitive)."""
    return events.where(is_play())


def keyed_plays(events: DataFrame) -> DataFrame:
    """Plays that satisfy the keyed star's NOT NULL keys (ts and a user id)."""
    return events.where(is_play() & F.col("ts").isNotNull() & has_user("userId"))


def copy_digest(seed: int = 1) -> Column:
    """64 bits of all 18 log columns, which repeat deliveries of a row share.

    Hashes skip NULL, so whether a value is NULL is hashed as well.
    """
    return F.xxhash64(F.lit(seed), *[v for c in LOG_COLUMNS for v in (F.col(c), F.isnull(c))])


#: Two digests tell different rows apart without carrying all their columns.
COPY = ["_copy1", "_copy2"]


def with_copy_digests(events: DataFrame) -> DataFrame:
    return events.withColumns({name: copy_digest(seed) for seed, name in enumerate(COPY, 1)})


def distinct_log_rows(events: DataFrame, *columns: Column | str) -> DataFrame:
    """``columns`` of one row per group of rows equal in all 18 log columns (repeat deliveries)."""
    rows = with_copy_digests(events).select(*columns, *COPY)
    return rows.distinct().drop(*COPY)
