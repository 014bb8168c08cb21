"""Physical plan checks: no Python row UDFs or cartesian products in the core
jobs, filters and column pruning reach the Parquet scan."""

import pytest

from starflow import jobs
from tests.conftest import data_dir

CORE = ["keyed_songs", "keyed_users", "keyed_time", "keyed_songplays", "warehouse_users",
        "warehouse_time", "warehouse_songplays", "hourly_play_counts", "daily_active_users",
        "session_summary", "inactivity_sessions", "user_level_history", "retention_cohorts",
        "top_songs_monthly", "top_artists_by_listeners", "next_song_transitions",
        "duplicate_event_report", "late_arrival_report", "csv_events_typed", "churned_users",
        "co_listened_song_pairs", "approx_distinct_listeners_per_song", "similar_listeners"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_no_python_udf_or_cartesian(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_play_filter_and_columns_reach_the_scan(spark):
    df = jobs.keyed_time(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)" in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "artist" not in scan and "userAgent" not in scan


def test_heavy_hitters_shuffle_summaries_not_rows(spark):
    plan = _plan(jobs.approx_top_songs_daily(spark, data_dir("sf0.001")))
    assert "MapInPandas" in plan and "FlatMapGroupsInPandas" in plan


@pytest.mark.parametrize("name", ["session_summary", "inactivity_sessions", "user_level_history",
                                  "next_song_transitions", "peak_concurrent_plays_hourly"])
def test_repeated_lines_are_found_without_shuffling_whole_rows(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("userAgent" in line for line in shuffles)


def test_whole_rows_are_shuffled_once_to_report_copies(spark):
    plan = _plan(jobs.duplicate_event_report(spark, data_dir("sf0.001")))
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert "(_copy#" in shuffles[-1]  # the first to run; a filter follows it
