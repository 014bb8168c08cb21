"""Erase users from the activity log and the published keyed star.

The star keeps one folder per version, and versions hold only what was new in
them, so a user's rows may lie in any of them. Erasure publishes a new version
whose users, time and facts are complete copies without the erased users, and
then empties these tables in all earlier versions. A run that breaks off leaves
a readable star; running it again finishes the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.functions.text import has_user, user_id_of
from starflow.plans.pipelines import read_keyed_table
from starflow.plans.publish import (SNAPSHOT_SUFFIX, commit, current_version, last_fact_id, read_commit,
                                    version_dir)
from starflow.sources import sinks
from starflow.sources.storage import exists

CANCELLED_PAGE = "Cancellation Confirmation"
#: Tables with rows of users, as stored in a version folder.
USER_TABLES = ("users", "songplays", "time", f"songplays{SNAPSHOT_SUFFIX}", f"time{SNAPSHOT_SUFFIX}")


def cancelled_users(events: DataFrame) -> DataFrame:
    """(userId) of everyone with a cancellation, whenever it happened."""
    return events.where((F.col("page") == CANCELLED_PAGE) & has_user("userId")).select("userId").distinct()


def erase_from_star(spark: SparkSession, target_root: str, users: DataFrame) -> DataFrame:
    """Publish the star without ``users`` (user_id); returns its row counts.

    A time row goes only if no remaining play has its timestamp. Fact ids stay,
    and later loads continue after the largest id ever given.
    """
    before = current_version(spark, target_root)
    if before is None:
        raise ValueError("there is no published star to erase from")
    vdir = version_dir(target_root, before + 1)
    read = lambda table: read_keyed_table(spark, target_root, table, before=before + 1)
    facts = read("songplays")
    sinks.write_parquet(facts.join(users, "user_id", "left_anti").select(*facts.columns), f"{vdir}/songplays{SNAPSHOT_SUFFIX}")
    kept = spark.read.parquet(f"{vdir}/songplays{SNAPSHOT_SUFFIX}")
    lost = (facts.join(users, "user_id", "left_semi").select("start_time").distinct()
            .join(kept.select("start_time"), "start_time", "left_anti"))
    written = sinks.write_together({
        f"{vdir}/users": read("users").join(users, "user_id", "left_anti"),
        f"{vdir}/time{SNAPSHOT_SUFFIX}": read("time").join(lost, "start_time", "left_anti")})
    counts = {r.table_name: r.row_count for r in read_commit(spark, target_root, before).collect()}
    counts |= {"users": written[f"{vdir}/users"], "time": written[f"{vdir}/time{SNAPSHOT_SUFFIX}"],
               "songplays": kept.count()}
    commit(spark, target_root, before + 1, counts, last_fact_id(spark, target_root, before))
    for version in range(1, before + 1):
        for table in USER_TABLES:
            path = f"{version_dir(target_root, version)}/{table}"
            if exists(spark, path):
                schema = spark.read.parquet(path).schema
                sinks.write_parquet(spark.createDataFrame([], schema), path)
    return read_commit(spark, target_root, before + 1)


def erase_cancelled_users(spark: SparkSession, target_root: str, events: DataFrame,
                          log_path: str) -> DataFrame:
    """Erase everyone who cancelled from the star, and write the remaining log.

    Returns (table_name, rows_before, rows_erased, rows_after).
    """
    before = {r.table_name: r.row_count for r in read_commit(spark, target_root).collect()}
    gone = cancelled_users(events)
    events.join(gone, "userId", "left_anti").select(*events.columns).write.parquet(log_path)
    user_ids = gone.select(user_id_of("userId").alias("user_id")).distinct()
    after = {r.table_name: r.row_count for r in erase_from_star(spark, target_root, user_ids).collect()}
    before["log_events"], after["log_events"] = events.count(), spark.read.parquet(log_path).count()
    rows = [(name, before[name], before[name] - after[name], after[name])
            for name in ("log_events", "users", "time", "songplays")]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_erased bigint, rows_after bigint")


ERASE_CANCELLED_USERS_SQL = """
WITH gone AS (SELECT DISTINCT userId FROM log_events WHERE page = 'Cancellation Confirmation' AND userId <> ''),
e AS (SELECT l.*, g.userId IS NOT NULL AS erased,
             page = 'NextSong' AND ts IS NOT NULL AND l.userId IS NOT NULL AND l.userId <> '' AS fact
      FROM log_events l LEFT JOIN gone g ON l.userId = g.userId),
n AS (
  SELECT 'log_events' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE NOT erased) AS rows_after FROM e
  UNION ALL SELECT 'users', count(DISTINCT userId), count(DISTINCT userId) FILTER (WHERE NOT erased)
  FROM e WHERE coalesce(fact, false)
  UNION ALL SELECT 'time', count(DISTINCT ts), count(DISTINCT ts) FILTER (WHERE NOT erased)
  FROM e WHERE coalesce(fact, false)
  UNION ALL SELECT 'songplays', count(*), count(*) FILTER (WHERE NOT erased) FROM e WHERE coalesce(fact, false))
SELECT table_name, rows_before, rows_before - rows_after AS rows_erased, rows_after FROM n
"""
