"""One clean catalog row per recording, and facts that point to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.plans.common import ARRIVAL

#: When a record's value may stand for the whole recording.
USABLE = {
    "title": "title <> ''", "artist_id": "artist_id <> ''", "artist_name": "artist_name <> ''",
    "artist_location": "artist_location <> ''", "year": "year <> 0",
    "duration": "duration > 0 AND duration < double('infinity')",
}
COLUMNS = ["song_id", "merged_ids", *USABLE]


def master_songs(song_records: DataFrame, clusters: DataFrame) -> DataFrame:
    """One row per cluster of song ids that denote the same recording.

    ``clusters`` has song_id and cluster_id. Each column takes the first usable value
    to arrive, so the values of a row may come from different records.
    """
    place = F.struct(*ARRIVAL)
    # Songs are reduced before clusters, so the records of a common recording never meet in one task.
    ranked = [F.min_by(F.struct(place.alias("place"), F.col(c).alias("value")), F.when(F.expr(usable), place)).alias(c)
              for c, usable in USABLE.items()]
    songs = song_records.where("song_id IS NOT NULL").groupBy("song_id").agg(*ranked).join(clusters, "song_id")
    first = [F.min_by(f"{c}.value", f"{c}.place").alias(c) for c in USABLE]
    return (songs.groupBy(F.col("cluster_id").alias("id")).agg(F.count(F.lit(1)).alias("merged_ids"), *first)
            .withColumnRenamed("id", "song_id").select(*COLUMNS))


def repointed_songplays(songplays: DataFrame, clusters: DataFrame, master: DataFrame) -> DataFrame:
    """The facts with the song and artist ids of the master catalog."""
    ids = (clusters.select("song_id", "cluster_id")
           .join(master.select(F.col("song_id").alias("cluster_id"), F.col("artist_id").alias("master_artist")), "cluster_id"))
    known = F.col("cluster_id").isNotNull()
    new = {"song_id": F.coalesce("cluster_id", "song_id"),
           "artist_id": F.when(known, F.col("master_artist")).otherwise(F.col("artist_id"))}
    return songplays.join(ids, "song_id", "left").select(*[new.get(c, F.col(c)).alias(c) for c in songplays.columns])


def with_plays(master: DataFrame, songplays: DataFrame) -> DataFrame:
    """The master catalog with the number of repointed facts of each row."""
    plays = songplays.where("song_id IS NOT NULL").groupBy("song_id").agg(F.count(F.lit(1)).alias("plays"))
    return master.join(plays, "song_id", "left").select(*COLUMNS, F.coalesce("plays", F.lit(0)).alias("plays"))
