"""Payouts, the listening cube, restated days, shared accounts and the unified history against SQL."""

import pytest
from starflow.plans import history, shared_accounts
from starflow.sources import tables


def test_sessions_that_overlap_across_days(spark):
    day = 86_400_000
    # Made-up plays: (user, session, ts, length in seconds).
    rows = [("1", 1, 0, 3 * 86400.0), ("1", 2, day, 10.0), ("1", 2, day + 5000, 10.0), ("1", 3, day + 10_000, 5.0),
            ("1", 4, 5 * day, 10.0),
            ("2", 5, 0, 10.0), ("2", 6, 10_000, 10.0), ("2", 5, 3000, 1.0),
            ("3", 7, 0, float("nan")), ("3", 8, 0, 10.0), ("3", 9, 0, float("inf"))]
    df = spark.createDataFrame(rows, "userId string, sessionId bigint, ts bigint, length double")
    missing = [f"CAST(NULL AS string) AS {c}" for c in tables.LOG_COLUMNS if c not in (*df.columns, "page")]
    got = shared_accounts.shared_account_overlaps(df.selectExpr("*", "'NextSong' AS page", *missing)).selectExpr(
        "user_id", "overlapping_sessions", "max_sessions", "unix_millis(first_overlap_at)", "overlap_seconds")
    assert [tuple(r) for r in got.collect()] == [(1, 3, 3, day, 15.0)]
