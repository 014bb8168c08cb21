"""Listener similarity by exact set join.

Every user's songs are ordered from the rarest to the most played. Two users
whose song sets have Jaccard similarity t or more have 2t / (1 + t) of the
smaller set or more in common, so they share a song among the first few of
both, and behind the first such song both have enough songs left. Pairs that
never meet that way are not formed; no qualifying pair is lost. The rest get
their similarity from their whole sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starflow.session import new_run_dir

MIN_SONGS = 5
THRESHOLD = 0.5


def user_song_sets(songplays: DataFrame, min_songs: int = MIN_SONGS) -> DataFrame:
    """Distinct (user_id, song_id) of users with at least ``min_songs`` songs, with set size."""
    pairs = (songplays.where(F.col("song_id").isNotNull() & F.col("user_id").isNotNull())
             .select("user_id", "song_id").distinct())
    sizes = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_songs)
    return pairs.join(sizes, "user_id")


def _first(share: float) -> Column:
    """Places that hold a song of every subset with at least ``share`` of a user's songs."""
    # A hair less than the share, so that rounding never drops a song.
    return F.col("place") <= F.col("n") - F.ceil(F.col("n") * F.lit(share) - 1e-6) + 1


def rare_songs(sets: DataFrame, threshold: float) -> DataFrame:
    """(user_id, n, song_id, place): the rarest songs of each user, enough to share one
    with every user at least ``threshold`` similar; place 1 is the rarest."""
    listeners = sets.groupBy("song_id").agg(F.count(F.lit(1)).alias("_users"))
    place = F.row_number().over(Window.partitionBy("user_id").orderBy("_users", "song_id"))
    return (sets.join(listeners, "song_id").select("user_id", "n", "song_id", place.alias("place"))
            .where(_first(threshold)))


def candidate_pairs(rare: DataFrame, threshold: float) -> DataFrame:
    """(small, large, n_small, n_large): users who can be at least ``threshold`` similar."""
    def side(rows: DataFrame, user: str) -> DataFrame:
        return rows.select("song_id", F.col("user_id").alias(user), F.col("n").alias(f"n_{user}"),
                           (F.col("n") - F.col("place")).alias(f"left_{user}"))

    small = side(rare.where(_first(2 * threshold / (1 + threshold))), "small")
    common = threshold / (1 + threshold) * (F.col("n_small") + F.col("n_large"))
    return (small.join(side(rare, "large"), "song_id")
            .where((F.col("n_small") < F.col("n_large"))
                   | ((F.col("n_small") == F.col("n_large")) & (F.col("small") < F.col("large"))))
            .where(F.least("left_small", "left_large") + 1 >= common - 1e-6)
            .select("small", "large", "n_small", "n_large").distinct())


def similar_listeners(songplays: DataFrame, threshold: float = THRESHOLD,
                      min_songs: int = MIN_SONGS) -> DataFrame:
    """Pairs (user_a < user_b) with Jaccard similarity of their song sets >= ``threshold``.

    The sets are read several times, so they are stored first.
    """
    path = new_run_dir(songplays.sparkSession, "listener_songs")
    user_song_sets(songplays, min_songs).write.parquet(path)
    stored = songplays.sparkSession.read.parquet(path)
    # One row per user and set; a pair then needs no row per song.
    sets = stored.groupBy("user_id").agg(F.collect_list(F.xxhash64("song_id")).alias("songs"))
    pairs = (candidate_pairs(rare_songs(stored, threshold), threshold)
             .join(sets.select(F.col("user_id").alias("small"), F.col("songs").alias("_small")), "small")
             .join(sets.select(F.col("user_id").alias("large"), F.col("songs").alias("_large")), "large"))
    both = F.size(F.array_intersect("_small", "_large"))
    return (pairs.select(F.least("small", "large").alias("user_a"), F.greatest("small", "large").alias("user_b"),
                         (both / (F.col("n_small") + F.col("n_large") - both)).alias("similarity_estimate"))
            .where(F.col("similarity_estimate") >= F.lit(threshold)))
