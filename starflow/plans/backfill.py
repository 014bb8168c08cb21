"""Catalog files that arrive after the plays: fill in the songs of stored facts.

Facts that have a song keep it. Each backfill is one more version of the keyed
star; what it changed stays on record in the version's ``backfills`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.operators.ids import dense_ids
from starflow.plans import keyed
from starflow.plans.common import ARRIVAL, keyed_plays
from starflow.plans.pipelines import merge_catalog, read_keyed_table
from starflow.plans.publish import (SNAPSHOT_SUFFIX, commit, current_version, last_fact_id, read_commit,
                                    read_versioned, version_dir)
from starflow.sources import sinks


def backfill_songs(spark: SparkSession, target_root: str, song_records: DataFrame, events: DataFrame) -> int:
    """Merge late ``song_records`` and match the facts without a song again.

    ``events`` are the log rows that one load gave its ids, in their order; they
    hold the names that facts do not store. Returns the number of facts filled
    in. Nothing is published if the records bring nothing new.
    """
    before = current_version(spark, target_root)
    if before is None:
        raise ValueError("there is no published star to fill in")
    vdir = version_dir(target_root, before + 1)
    added = merge_catalog(spark, target_root, before + 1, song_records)
    facts = read_keyed_table(spark, target_root, "songplays", before=before + 1)
    plays = (dense_ids(keyed_plays(events), ARRIVAL[:-1], ARRIVAL[-1], "songplay_id")
             .select("songplay_id", "song", "artist", "length")
             .join(facts.where("song_id IS NULL").select("songplay_id"), "songplay_id", "left_semi"))
    matched = keyed.match_plays(plays, spark.read.parquet(f"{vdir}/candidates")).where("song_id IS NOT NULL")
    sinks.write_parquet(matched.select("songplay_id", "song_id", "artist_id"), f"{vdir}/backfills")
    found = spark.read.parquet(f"{vdir}/backfills")
    filled = found.count()
    if not filled and not any(added.values()):
        return 0

    late = found.select("songplay_id", F.struct("song_id", "artist_id").alias("late"))
    whole = facts.join(late, "songplay_id", "left").select(*[
        F.coalesce(c, f"late.{c}").alias(c) if c in ("song_id", "artist_id") else F.col(c) for c in facts.columns])
    sinks.write_together({f"{vdir}/songplays{SNAPSHOT_SUFFIX}": whole,
                          f"{vdir}/users": read_keyed_table(spark, target_root, "users", before=before + 1)})
    counts = {r.table_name: r.row_count for r in read_commit(spark, target_root, before).collect()}
    counts |= {name: counts[name] + n for name, n in added.items()}
    commit(spark, target_root, before + 1, counts, last_fact_id(spark, target_root, before))
    return filled


def facts_with_backfills(spark: SparkSession, target_root: str) -> DataFrame:
    """The stored facts; ``backfilled`` marks those whose song came later."""
    facts = read_keyed_table(spark, target_root, "songplays")
    late = read_versioned(spark, target_root, "backfills", append_only=True)
    if late is None:
        return facts.withColumn("backfilled", F.lit(False))
    late = late.select("songplay_id", F.lit(True).alias("late"))
    return (facts.join(late, "songplay_id", "left")
            .select(*facts.columns, F.coalesce("late", F.lit(False)).alias("backfilled")))
