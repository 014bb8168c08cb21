"""Accounts that play music in several sessions at the same moment.

A user's sessions are compared in order of time. Running values are first taken
within each day and then carried from day to day, so an account with very many
plays is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starflow.functions.text import has_user, user_id_of
from starflow.plans.common import filter_plays

DAY_MS = 86_400_000
BEFORE = (Window.unboundedPreceding, -1)


def _earlier(rows: DataFrame, order: list[Column], total: Callable[[str], Column], of: str, name: str) -> DataFrame:
    """Add ``name``: the total (sum, max or min) of column ``of`` over a user's
    earlier rows; without any, a sum is 0 and the others NULL. ``order`` starts with milliseconds."""
    rows = rows.withColumn("day", F.floor(order[0] / DAY_MS))
    before = Window.partitionBy("user_id").orderBy("day").rowsBetween(*BEFORE)
    days = (rows.groupBy("user_id", "day").agg(total(of).alias("total"))
            .select("user_id", "day", total("total").over(before).alias("carried")))
    inside = total(of).over(Window.partitionBy("user_id", "day").orderBy(*order).rowsBetween(*BEFORE))
    # greatest and least pass over NULL.
    joint = {F.max: F.greatest("carried", "inside"), F.min: F.least("carried", "inside"),
             F.sum: F.coalesce("carried", F.lit(0)) + F.coalesce("inside", F.lit(0))}[total]
    return (rows.withColumn("inside", inside).join(days, ["user_id", "day"])
            .withColumn(name, joint).drop("day", "inside", "carried"))


def playing_spans(events: DataFrame) -> DataFrame:
    """(user_id, session_id, start, end): when each session plays, without overlaps.

    A play runs from its ts up to, but not at, ts + 1000 * length.
    """
    start = F.col("ts").cast("double")
    plays = (filter_plays(events)
             .where(has_user("userId") & F.expr("ts IS NOT NULL AND sessionId IS NOT NULL"
                                                " AND length > 0 AND length < double('infinity')"))
             .select(user_id_of("userId").alias("user_id"), F.col("sessionId").alias("session_id"),
                     start.alias("start"), (start + 1000.0 * F.col("length")).alias("end"))
             .where("end > start").distinct())
    session = Window.partitionBy("user_id", "session_id").orderBy("start", "end")
    reach = F.max("end").over(session.rowsBetween(*BEFORE))
    return (plays.withColumn("opens", (reach.isNull() | (F.col("start") > reach)).cast("int"))
            .withColumn("span", F.sum("opens").over(session.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("user_id", "session_id", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .drop("span"))


def shared_account_overlaps(events: DataFrame) -> DataFrame:
    """One row per user with at least two sessions playing at some moment."""
    order = ["start", "end", "session_id"]
    spans = _earlier(playing_spans(events), [F.col(c) for c in order], F.max, "end", "reach")
    spans = _earlier(spans, [-F.col(c) for c in order], F.min, "start", "next")
    # Spans that meet no other one, usually nearly all, go before the sweep.
    meet = spans.where("reach > start OR next < end")
    sessions = meet.groupBy("user_id").agg(F.count_distinct("session_id").alias("overlapping_sessions"))

    change = lambda at, by: F.struct(F.col(at).alias("at"), F.lit(by).alias("change"))
    moments = (meet.select("user_id", F.inline(F.array(change("start", 1), change("end", -1))))
               .groupBy("user_id", "at").agg(F.sum("change").alias("change")))
    moments = _earlier(moments, [F.col("at")], F.sum, "change", "running")
    moments = _earlier(moments, [-F.col("at")], F.min, "at", "until")
    swept = (moments.withColumn("playing", F.col("running") + F.col("change")).where("playing >= 2")
             .groupBy("user_id").agg(F.max("playing").alias("max_sessions"), F.min("at").alias("first"),
                                     (F.sum(F.col("until") - F.col("at")) / 1000).alias("overlap_seconds")))
    return sessions.join(swept, "user_id").select(
        "user_id", "overlapping_sessions", "max_sessions",
        F.timestamp_millis(F.col("first").cast("bigint")).alias("first_overlap_at"), "overlap_seconds")


SHARED_ACCOUNT_OVERLAPS_SQL = """
WITH p AS (
  SELECT DISTINCT CAST(userId AS BIGINT) AS u, sessionId AS x, CAST(ts AS DOUBLE) AS s,
         CAST(ts AS DOUBLE) + 1000.0::DOUBLE * length AS e
  FROM log_events WHERE page = 'NextSong' AND userId <> '' AND ts IS NOT NULL AND sessionId IS NOT NULL
    AND length > 0 AND isfinite(length)
), m AS (
  SELECT u, t, lead(t) OVER (PARTITION BY u ORDER BY t) AS z FROM (SELECT u, s AS t FROM p UNION SELECT u, e FROM p)
), k AS (SELECT DISTINCT m.u, m.t, m.z, p.x FROM m JOIN p ON p.u = m.u AND p.s <= m.t AND m.t < p.e),
n AS (SELECT *, count(*) OVER (PARTITION BY u, t) AS n FROM k)
SELECT u AS user_id, count(DISTINCT x) AS overlapping_sessions, max(n) AS max_sessions,
       make_timestamp(CAST(min(t) AS BIGINT) * 1000) AS first_overlap_at, sum((z - t) / n) / 1000 AS overlap_seconds
FROM n WHERE n >= 2 GROUP BY u
"""
