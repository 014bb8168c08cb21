"""How many plays run at the same moment.

A play adds one at its start and takes one away at its end. These changes are
first summed per millisecond, so an hour never has more than 3.6 million of
them, however many plays it sees. Each hour is swept by itself; what runs over
from earlier hours is a running sum over one row per hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starflow.plans.common import distinct_log_rows, filter_plays

HOUR_MS = 3_600_000


def _hour(ms: str) -> Column:
    return F.col(ms) - F.pmod(F.col(ms), F.lit(HOUR_MS))


def peak_concurrent_plays_hourly(events: DataFrame) -> DataFrame:
    """(hour_start, peak_plays, peak_at) of every hour in which a play runs.

    A play runs from its ts up to, but not at, ts + 1000 * length. Repeated
    deliveries of a log line count once.
    """
    plays = (distinct_log_rows(filter_plays(events).where("ts IS NOT NULL AND length > 0"), F.col("ts").alias("start"),
                               (F.col("ts").cast("double") + 1000.0 * F.col("length")).alias("end"))
             .where(F.col("end") < float(1 << 53))
             # All starts are whole milliseconds, so an end may wait for the next one.
             .withColumn("end", F.ceil("end")).where("end > start"))
    change = lambda at, by: F.struct(at.alias("at"), F.lit(by).alias("change"))
    changes = (plays.select(F.inline(F.array(
                   change(F.col("start"), 1), change(F.col("end"), -1),
                   change(_hour("start"), 0), change(_hour("end"), 0))))
               .groupBy("at").agg(F.sum("change").alias("change")).withColumn("hour", _hour("at")))

    inside = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    hours = (changes.withColumn("running", F.sum("change").over(inside))
             .groupBy("hour").agg(F.max(F.struct("running", (-F.col("at")).alias("at"))).alias("peak"),
                                  F.sum("change").alias("change")))
    by_hour = Window.orderBy("hour")
    hours = (hours.withColumn("after", F.sum("change").over(by_hour.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("next", F.lead("hour").over(by_hour)))
    swept = hours.select("hour", (F.col("peak.running") + F.col("after") - F.col("change")).alias("peak_plays"),
                         (-F.col("peak.at")).alias("at"))
    # Hours without any change, through which long plays run.
    quiet = (hours.where((F.col("after") > 0) & (F.col("next") > F.col("hour") + HOUR_MS))
             .select(F.explode(F.sequence(F.col("hour") + HOUR_MS, F.col("next") - HOUR_MS, F.lit(HOUR_MS))).alias("hour"),
                     F.col("after").alias("peak_plays"))
             .withColumn("at", F.col("hour")))
    return (swept.unionByName(quiet).where("peak_plays > 0")
            .select(F.timestamp_millis("hour").alias("hour_start"), "peak_plays",
                    F.timestamp_millis("at").alias("peak_at")))


PEAK_CONCURRENT_PLAYS_HOURLY_SQL = """
WITH p AS (
  SELECT DISTINCT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page,
         registration, sessionId, song, status, ts, userAgent, userId
  FROM log_events WHERE page = 'NextSong' AND ts IS NOT NULL AND length > 0
), r AS (SELECT ts AS s, CAST(ts AS DOUBLE) + 1000.0 * length AS e FROM p),
hours AS (SELECT DISTINCT unnest(generate_series(s // 3600000, CAST(floor(e / 3600000) AS BIGINT))) * 3600000 AS h FROM r),
moments AS (SELECT DISTINCT s // 3600000 * 3600000 AS h, s AS m FROM r UNION SELECT h, h FROM hours),
-- Running at m: started by then, less those that ended by then.
starts AS (SELECT s, count(*) AS n FROM r GROUP BY s), ends AS (SELECT e, count(*) AS n FROM r GROUP BY e),
cs AS (SELECT s, sum(n) OVER (ORDER BY s) AS n FROM starts), ce AS (SELECT e, sum(n) OVER (ORDER BY e) AS n FROM ends),
started AS (SELECT m.h, m.m, cs.n FROM moments m ASOF JOIN cs ON m.m >= cs.s),
running AS (SELECT x.h, x.m, x.n - coalesce(ce.n, 0) AS k FROM started x ASOF LEFT JOIN ce ON CAST(x.m AS DOUBLE) >= ce.e)
SELECT make_timestamp(h * 1000) AS hour_start, CAST(max(k) AS BIGINT) AS peak_plays,
       make_timestamp(arg_min(m, (-k, m)) * 1000) AS peak_at
FROM running GROUP BY h HAVING max(k) > 0
"""
