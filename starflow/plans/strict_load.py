"""A keyed load that stops at the first file with a bad record.

Files count as transactions: song files first, then log files, each in path
order. A record that breaks a NOT NULL key refuses its whole file and ends the
load. All files before it are published. The first bad file is found from one
row of counts per file, so the files before it load together instead of one by
one, with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.functions.text import has_user
from starflow.plans import keyed
from starflow.plans.common import is_play
from starflow.plans.pipelines import load_keyed_star


class RefusedFileError(ValueError):
    """A strict load ended at a file with bad records; earlier files are loaded."""


def file_records(song_records: DataFrame, events: DataFrame) -> DataFrame:
    """(kind, src_file, records, bad_records) of every input file."""
    count, bad_key = F.count(F.lit(1)), F.col("ts").isNull() | ~has_user("userId")
    songs = (keyed.first_records(song_records).groupBy("src_file")
             .agg(count.alias("records"),
                  F.count_if(F.col("song_id").isNull() | F.col("artist_id").isNull()).alias("bad_records")))
    logs = events.groupBy("src_file").agg(F.count_if(is_play()).alias("records"),
                                          F.count_if(is_play() & bad_key).alias("bad_records"))
    return (songs.select(F.lit("song").alias("kind"), "*")
            .unionByName(logs.select(F.lit("log").alias("kind"), "*")))


def load_keyed_star_strictly(spark: SparkSession, target_root: str, song_records: DataFrame,
                             events: DataFrame, report_path: str, fail: bool = False) -> DataFrame:
    """Load the files before the first bad one into the keyed star.

    Returns one row per file with its status: loaded, refused or not reached.
    The same report is written to ``report_path``. With ``fail`` a refused file
    raises an error once the earlier files are published.
    """
    file_records(song_records, events).write.parquet(f"{report_path}/records")
    files = spark.read.parquet(f"{report_path}/records")
    # "song" files come before "log" files, so the kind sorts downwards.
    refused = files.where("bad_records > 0").orderBy(F.desc("kind"), "src_file").first()
    place = F.lit(0)
    if refused:
        earlier = F.col("src_file") < refused.src_file
        if refused.kind == "song":
            song_records, events = song_records.where(earlier), events.where(F.lit(False))
            later_kind = F.col("kind") == "log"
        else:
            events, later_kind = events.where(earlier), F.lit(False)
        same_kind = F.col("kind") == refused.kind
        place = (F.when(same_kind & (F.col("src_file") == refused.src_file), 1)
                 .when(later_kind | (same_kind & ~earlier), 2).otherwise(0))
    load_keyed_star(spark, target_root, events, song_records)
    status = F.element_at(F.array(*map(F.lit, ("loaded", "refused", "not reached"))), place + 1)
    files.withColumn("status", status).write.parquet(f"{report_path}/status")
    if fail and refused:
        raise RefusedFileError(f"{refused.src_file}: {refused.bad_records} of {refused.records} records "
                               "break a NOT NULL key")
    return spark.read.parquet(f"{report_path}/status")


STRICT_KEYED_LOAD_SQL = """
WITH firsts AS (SELECT *, row_number() OVER (PARTITION BY src_file ORDER BY src_line) AS rn FROM song_records),
files AS (
  SELECT 'song' AS kind, 1 AS k, src_file, count(*) AS records,
         count(*) FILTER (WHERE song_id IS NULL OR artist_id IS NULL) AS bad_records
  FROM firsts WHERE rn = 1 GROUP BY src_file
  UNION ALL
  SELECT 'log', 2, src_file, count(*) FILTER (WHERE page = 'NextSong'),
         count(*) FILTER (WHERE page = 'NextSong' AND (ts IS NULL OR userId IS NULL OR userId = ''))
  FROM log_events GROUP BY src_file
), seen AS (
  SELECT *, sum(CASE WHEN bad_records > 0 THEN 1 ELSE 0 END) OVER (ORDER BY k, src_file) AS bad_files FROM files
)
SELECT kind, src_file, records, bad_records,
       CASE WHEN bad_files = 0 THEN 'loaded'
            WHEN bad_files = 1 AND bad_records > 0 THEN 'refused' ELSE 'not reached' END AS status
FROM seen
"""
