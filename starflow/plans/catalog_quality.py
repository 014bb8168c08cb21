"""Catalog quality: conflicting records, name variants, and clusters of ids
that denote the same recording or the same artist."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.operators.graph import connected_components


def artist_name_variants(song_records: DataFrame) -> DataFrame:
    """Artist ids whose records disagree on name or location."""
    rows = song_records.where(F.col("artist_id").isNotNull())
    return (rows.groupBy("artist_id")
            .agg(F.sort_array(F.collect_set("artist_name")).alias("names"),
                 F.sort_array(F.collect_set("artist_location")).alias("locations"),
                 F.count(F.lit(1)).alias("records"))
            .where((F.size("names") > 1) | (F.size("locations") > 1)))


def catalog_conflicts(song_records: DataFrame) -> DataFrame:
    """Song ids whose records disagree on title, artist, year or duration."""
    rows = song_records.where(F.col("song_id").isNotNull())
    return (rows.groupBy("song_id")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct(F.struct("title", "artist_id", "year", "duration")).alias("variants"),
                 F.sort_array(F.collect_set("year")).alias("years"))
            .where("variants > 1"))


def _with_sizes(labels: DataFrame, member: str) -> DataFrame:
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        member, F.col("component").alias("cluster_id"), "cluster_size")


def recording_clusters(song_records: DataFrame) -> DataFrame:
    """Song ids linked through equal (title, artist name, duration), transitively."""
    rows = song_records.where(F.col("song_id").isNotNull())
    key = F.when(F.col("title").isNotNull() & F.col("artist_name").isNotNull()
                 & F.col("duration").isNotNull(),
                 F.struct("title", "artist_name", "duration"))
    members = rows.select(F.col("song_id").alias("member"), key.alias("key"))
    labels = connected_components(members)
    return _with_sizes(labels.withColumnRenamed("member", "song_id"), "song_id")


def artist_alias_clusters(song_records: DataFrame) -> DataFrame:
    """Artist ids linked through any shared part of a ';'-joined name, transitively."""
    rows = song_records.where(F.col("artist_id").isNotNull() & F.col("artist_name").isNotNull())
    parts = rows.select(F.col("artist_id").alias("member"),
                        F.explode(F.split("artist_name", ";")).alias("part"))
    parts = parts.select("member", F.trim(F.col("part"), F.lit(" ")).alias("key"))
    parts = parts.select("member", F.when(F.col("key") != "", F.col("key")).alias("key"))
    labels = connected_components(parts)
    return _with_sizes(labels.withColumnRenamed("member", "artist_id"), "artist_id")


ARTIST_NAME_VARIANTS_SQL = """
SELECT artist_id,
       coalesce(list_sort(list(DISTINCT artist_name) FILTER (WHERE artist_name IS NOT NULL)), []::VARCHAR[]) AS names,
       coalesce(list_sort(list(DISTINCT artist_location) FILTER (WHERE artist_location IS NOT NULL)), []::VARCHAR[]) AS locations,
       count(*) AS records
FROM song_records WHERE artist_id IS NOT NULL GROUP BY artist_id
HAVING count(DISTINCT artist_name) > 1 OR count(DISTINCT artist_location) > 1
"""

CATALOG_CONFLICTS_SQL = """
SELECT song_id, count(*) AS records, count(DISTINCT (title, artist_id, year, duration)) AS variants,
       coalesce(list_sort(list(DISTINCT year) FILTER (WHERE year IS NOT NULL)), []::INTEGER[]) AS years
FROM song_records WHERE song_id IS NOT NULL GROUP BY song_id
HAVING count(DISTINCT (title, artist_id, year, duration)) > 1
"""
