"""Approximate reports with bounded memory: distinct listeners per song,
session-length quantiles per day and each day's heavy-hitter songs."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.functions.time import from_epoch_millis
from starflow.plans.activity import session_summary
from starflow.plans.common import filter_plays

# HLL sketch size: 2^14 registers, about 0.8% relative standard error; a
# sketch stays in exact list mode for small songs and is at most 16 KiB.
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most 1/10000 of the group size.
QUANTILE_ACCURACY = 10_000
# Heavy hitters: share of a day's plays that makes a song heavy, the share
# that must never be reported, and the counters kept per summary (error of a
# merged summary is at most plays / (counters + 1)).
HEAVY_SHARE = 0.01
NEVER_SHARE = 0.009
SUMMARY_COUNTERS = 2_000
# Summaries of a day that one task merges at most, for up to 64^3 input partitions.
MERGE_WIDTH = 64


def approx_distinct_listeners_per_song(songplays: DataFrame) -> DataFrame:
    """Estimated distinct listeners and exact plays per matched song (HLL sketches)."""
    plays = songplays.where(F.col("song_id").isNotNull())
    return (plays.groupBy("song_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_LG_K))
                 .cast("double").alias("listeners_estimate"),
                 F.count(F.lit(1)).alias("plays")))


def approx_session_length_quantiles(events: DataFrame) -> DataFrame:
    """Per day of session start: session count and approximate p50, p90, p99 durations."""
    s = session_summary(events).select(
        F.to_date("started_at").alias("day"),
        (F.unix_millis("ended_at") - F.unix_millis("started_at")).cast("double")
        .alias("_ms"))
    q = F.percentile_approx(F.col("_ms") / F.lit(1000.0), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (s.groupBy("day").agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
            .select("day", "sessions", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


SUMMARY_SCHEMA = "day date, song string, artist string, n bigint"


def _truncate(counts: pd.DataFrame, k: int) -> pd.DataFrame:
    """Misra-Gries reduction of exact counts: keep the k largest, minus the (k+1)-th."""
    if len(counts) <= k:
        return counts
    counts = counts.sort_values("n", ascending=False, kind="stable")
    cut = counts["n"].iloc[k]
    kept = counts.head(k).copy()
    kept["n"] = kept["n"] - cut
    return kept[kept["n"] > 0]


_KEYS = ["day", "song", "artist"]


def _fold(summary: pd.DataFrame | None, counts: pd.DataFrame) -> pd.DataFrame:
    """Merge counts into a summary and cut every day back to the counter budget."""
    both = counts if summary is None else pd.concat([summary, counts])
    both = both.groupby(_KEYS, sort=False)["n"].sum().reset_index()
    return pd.concat([_truncate(d, SUMMARY_COUNTERS) for _, d in both.groupby("day", sort=False)])


def _partition_summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One Misra-Gries summary per day of a partition, folded in batch by batch.

    Summaries are mergeable, so memory stays at the counter budget per day
    plus one Arrow batch, however large the partition.
    """
    summary = None
    for rows in batches:
        if len(rows):
            summary = _fold(summary, rows.groupby(_KEYS, sort=False).size().rename("n").reset_index())
    if summary is not None:
        yield summary[[*_KEYS, "n"]]


def _merge_summaries(summaries: pd.DataFrame) -> pd.DataFrame:
    return _fold(None, summaries)[[*_KEYS, "n"]].assign(part=summaries["part"].iloc[0])


def approx_top_songs_daily(events: DataFrame) -> DataFrame:
    """Songs with at least 1% of a day's plays, with counts within 0.1% of the day.

    Each partition reduces its plays to a Misra-Gries summary per day (at
    most ``SUMMARY_COUNTERS`` counters), the summaries of a day are merged
    level by level, and the day's exact play count comes from a plain
    aggregation. A summary under-counts by at most N/(counters+1); the
    estimate adds half that bound, and songs are reported when the estimate
    reaches the midpoint of the 0.9% and 1% shares.
    """
    plays = (filter_plays(events)
             .where(F.col("ts").isNotNull() & F.col("song").isNotNull()
                    & F.col("artist").isNotNull())
             .select(F.to_date(from_epoch_millis("ts")).alias("day"), "song", "artist"))
    totals = plays.groupBy("day").agg(F.count(F.lit(1)).alias("_plays"))
    merged = (plays.mapInPandas(_partition_summaries, SUMMARY_SCHEMA)
              .withColumn("part", F.spark_partition_id().cast("bigint")))
    for part in (F.floor(F.col("part") / MERGE_WIDTH), F.floor(F.col("part") / MERGE_WIDTH), F.lit(0)):
        merged = (merged.withColumn("part", part.cast("bigint")).groupBy("day", "part")
                  .applyInPandas(_merge_summaries, f"{SUMMARY_SCHEMA}, part bigint"))
    bound = F.col("_plays") / F.lit(SUMMARY_COUNTERS + 1)
    est = F.col("n") + bound / 2
    threshold = F.col("_plays") * F.lit((HEAVY_SHARE + NEVER_SHARE) / 2)
    return (merged.join(totals, "day")
            .where(est >= threshold)
            .select("day", "song", "artist", est.cast("double").alias("plays_estimate")))
