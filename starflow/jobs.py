"""Runnable jobs: each reads the input tables under ``root`` and returns a DataFrame.

Every job takes ``(spark, root)``, where ``root`` is a folder holding the
input tables as Parquet (see :mod:`starflow.sources.tables`). Jobs that
publish tables write them under a fresh folder inside the shared folder
(``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.operators.relational import union_all
from starflow.plans import (activity, approx, audit, catalog_quality, concurrency, erasure, history, keyed,
                            lake, layout, lookup, master_catalog, ml, pipelines, profile, rankings, repairs,
                            schema_drift, shared_accounts, similarity, strict_load, summaries, typed_csv, warehouse)
from starflow.plans.common import keyed_plays
from starflow.session import new_run_dir
from starflow.sources import sinks, staging
from starflow.sources import tables as t

# Parameters of the three lookup questions when none are given.
DEFAULT_SESSION_ITEM = (338, 4)
DEFAULT_USER_SESSION = (10, 182)
DEFAULT_TITLE = "All Hands Against His Own"


# --- keyed star ---------------------------------------------------------------

def keyed_songs(spark: SparkSession, root: str) -> DataFrame:
    return keyed.keyed_songs(t.song_records(spark, root))


def keyed_artists(spark: SparkSession, root: str) -> DataFrame:
    return keyed.keyed_artists(t.song_records(spark, root))


def keyed_users(spark: SparkSession, root: str) -> DataFrame:
    return keyed.keyed_users(t.log_events(spark, root))


def keyed_time(spark: SparkSession, root: str) -> DataFrame:
    return keyed.keyed_time(t.log_events(spark, root))


def keyed_songplays(spark: SparkSession, root: str) -> DataFrame:
    songs_in = t.song_records(spark, root)
    return keyed.keyed_songplays(t.log_events(spark, root), keyed.keyed_songs(songs_in),
                                 keyed.keyed_artists(songs_in))


# --- warehouse star -------------------------------------------------------------

def staged_events(spark: SparkSession, root: str) -> DataFrame:
    paths = staging.read_path_map(t.json_paths(spark, root))
    return staging.stage_events(t.log_lines(spark, root), paths)


def stage_log_events(spark: SparkSession, root: str) -> DataFrame:
    """Staged events, written to a staging folder and read back; lines that are
    not one JSON object go to the quarantine folder beside it."""
    path = new_run_dir(spark, "staging_events")
    sinks.write_together({f"{path}/events": staged_events(spark, root),
                          f"{path}/quarantine": staging.quarantine_lines(t.log_lines(spark, root))})
    return spark.read.parquet(f"{path}/events")


def log_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Unparseable raw lines, written to a quarantine folder and read back."""
    path = new_run_dir(spark, "log_line_quarantine")
    sinks.write_parquet(staging.quarantine_lines(t.log_lines(spark, root)), path)
    return spark.read.parquet(path)


def warehouse_songs(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.warehouse_songs(warehouse.staging_songs(t.song_records(spark, root)))


def warehouse_artists(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.warehouse_artists(warehouse.staging_songs(t.song_records(spark, root)))


def warehouse_users(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.warehouse_users(staged_events(spark, root))


def warehouse_time(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.warehouse_time(staged_events(spark, root))


def warehouse_songplays(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.warehouse_songplays(staged_events(spark, root),
                                         warehouse.staging_songs(t.song_records(spark, root)))


# --- lake star ---------------------------------------------------------------------

def _lake_round_trip(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    root = new_run_dir(spark, "lake")
    lake.write_lake_table(df, root, name)
    return lake.read_lake_table(spark, root, name)


def lake_songs(spark: SparkSession, root: str) -> DataFrame:
    return _lake_round_trip(spark, lake.lake_songs(t.song_records(spark, root)), "songs")


def lake_artists(spark: SparkSession, root: str) -> DataFrame:
    return _lake_round_trip(spark, lake.lake_artists(t.song_records(spark, root)), "artists")


def lake_users(spark: SparkSession, root: str) -> DataFrame:
    return _lake_round_trip(spark, lake.lake_users(t.log_events(spark, root)), "users")


def lake_time(spark: SparkSession, root: str) -> DataFrame:
    return _lake_round_trip(spark, lake.lake_time(t.log_events(spark, root)), "time")


def lake_songplays(spark: SparkSession, root: str) -> DataFrame:
    """Facts joined against the songs and artists folders as written."""
    out = new_run_dir(spark, "lake")
    songs_in = t.song_records(spark, root)
    lake.write_lake_table(lake.lake_songs(songs_in), out, "songs")
    lake.write_lake_table(lake.lake_artists(songs_in), out, "artists")
    facts = lake.lake_songplays(t.log_events(spark, root), lake.read_lake_table(spark, out, "songs"),
                                lake.read_lake_table(spark, out, "artists"))
    lake.write_lake_table(facts, out, "songplays")
    return lake.read_lake_table(spark, out, "songplays").select(*lake.SONGPLAY_COLUMNS)


# --- lookup tables ------------------------------------------------------------------

def event_extract(spark: SparkSession, root: str) -> DataFrame:
    """The extract written as fully quoted CSV and read back as text."""
    path = new_run_dir(spark, "event_extract")
    sinks.write_csv_quoted(lookup.event_extract(t.listen_csv(spark, root)), path)
    return sinks.read_csv_text(spark, path, lookup.EXTRACT_COLUMNS)


def _clustered(spark: SparkSession, df: DataFrame, name: str, keys) -> DataFrame:
    path = new_run_dir(spark, name)
    sinks.write_clustered(df, path, keys[0], keys[1])
    return spark.read.parquet(path)


def _ordered_extract(spark: SparkSession, root: str) -> DataFrame:
    return lookup.event_extract(t.listen_csv(spark, root), keep_order=True)


def session_items(spark: SparkSession, root: str) -> DataFrame:
    return _clustered(spark, lookup.session_items(_ordered_extract(spark, root)),
                      "music_session_items", lookup.SESSION_ITEMS_KEYS)


def session_users(spark: SparkSession, root: str) -> DataFrame:
    return _clustered(spark, lookup.session_users(_ordered_extract(spark, root)),
                      "music_session_users", lookup.SESSION_USERS_KEYS)


def song_listeners(spark: SparkSession, root: str) -> DataFrame:
    return _clustered(spark, lookup.song_listeners(_ordered_extract(spark, root)),
                      "music_users_listened_to_song", lookup.SONG_LISTENERS_KEYS)


def song_at_session_item(spark: SparkSession, root: str,
                         session_id: int = DEFAULT_SESSION_ITEM[0],
                         item_in_session: int = DEFAULT_SESSION_ITEM[1]) -> DataFrame:
    items = lookup.session_items(_ordered_extract(spark, root))
    return lookup.song_at_session_item(items, session_id, item_in_session)


def session_playlist(spark: SparkSession, root: str, user_id: int = DEFAULT_USER_SESSION[0],
                     session_id: int = DEFAULT_USER_SESSION[1]) -> DataFrame:
    users = lookup.session_users(_ordered_extract(spark, root))
    return lookup.session_playlist(users, user_id, session_id)


def listeners_of_song(spark: SparkSession, root: str, title: str = DEFAULT_TITLE) -> DataFrame:
    listeners = lookup.song_listeners(_ordered_extract(spark, root))
    return lookup.listeners_of_song(listeners, title)


def csv_events_typed(spark: SparkSession, root: str) -> DataFrame:
    """Typed events; fields that are not numbers are reported in the errors folder."""
    rows, path = t.listen_csv(spark, root), new_run_dir(spark, "csv_events_typed")
    sinks.write_together({f"{path}/events": typed_csv.csv_events_typed(rows),
                          f"{path}/errors": typed_csv.csv_parse_errors(rows)})
    return spark.read.parquet(f"{path}/events")


# --- usage reports --------------------------------------------------------------------

def hourly_play_counts(spark: SparkSession, root: str) -> DataFrame:
    return activity.hourly_play_counts(t.log_events(spark, root))


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return activity.daily_active_users(t.log_events(spark, root))


def page_counts_daily(spark: SparkSession, root: str) -> DataFrame:
    return activity.page_counts_daily(t.log_events(spark, root))


def plays_by_state(spark: SparkSession, root: str) -> DataFrame:
    return activity.plays_by_state(t.log_events(spark, root))


def paid_conversions_monthly(spark: SparkSession, root: str) -> DataFrame:
    return activity.paid_conversions_monthly(t.log_events(spark, root))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    return activity.session_summary(t.log_events(spark, root))


def inactivity_sessions(spark: SparkSession, root: str) -> DataFrame:
    return activity.inactivity_sessions(t.log_events(spark, root))


def listening_time_per_user_month(spark: SparkSession, root: str) -> DataFrame:
    return activity.listening_time_per_user_month(t.log_events(spark, root))


def churned_users(spark: SparkSession, root: str) -> DataFrame:
    return activity.churned_users(t.log_events(spark, root))


def retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return activity.retention_cohorts(t.log_events(spark, root))


def user_level_history(spark: SparkSession, root: str) -> DataFrame:
    return activity.user_level_history(t.log_events(spark, root))


def user_profile_changes(spark: SparkSession, root: str) -> DataFrame:
    return activity.user_profile_changes(t.log_events(spark, root))


def duplicate_event_report(spark: SparkSession, root: str) -> DataFrame:
    return activity.duplicate_event_report(t.log_events(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return activity.late_arrival_report(t.log_events(spark, root))


def next_song_transitions(spark: SparkSession, root: str) -> DataFrame:
    return activity.next_song_transitions(t.log_events(spark, root))


# --- catalog quality --------------------------------------------------------------------

def artist_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return catalog_quality.artist_name_variants(t.song_records(spark, root))


def catalog_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return catalog_quality.catalog_conflicts(t.song_records(spark, root))


def recording_clusters(spark: SparkSession, root: str) -> DataFrame:
    return catalog_quality.recording_clusters(t.song_records(spark, root))


def master_song_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The master catalog, stored beside the facts that point to it."""
    path, songs = new_run_dir(spark, "master_catalog"), t.song_records(spark, root)
    sinks.write_parquet(catalog_quality.recording_clusters(songs), f"{path}/clusters")
    clusters = spark.read.parquet(f"{path}/clusters")
    master = master_catalog.master_songs(songs, clusters)
    sinks.write_parquet(master_catalog.repointed_songplays(keyed_songplays(spark, root), clusters, master),
                        f"{path}/songplays")
    sinks.write_parquet(master_catalog.with_plays(master, spark.read.parquet(f"{path}/songplays")), f"{path}/songs")
    return spark.read.parquet(f"{path}/songs")


def artist_alias_clusters(spark: SparkSession, root: str) -> DataFrame:
    return catalog_quality.artist_alias_clusters(t.song_records(spark, root))


# --- rankings over keyed facts ---------------------------------------------------------------

def _keyed_star(spark: SparkSession, root: str):
    songs_in = t.song_records(spark, root)
    songs, artists = keyed.keyed_songs(songs_in), keyed.keyed_artists(songs_in)
    # Reports do not use fact ids, and numbering would scan the log twice.
    plays = keyed_plays(t.log_events(spark, root)).withColumn("songplay_id", F.lit(None).cast("bigint"))
    return songs, artists, keyed.songplay_rows(plays, keyed.song_candidates(songs, artists))


def top_songs_monthly(spark: SparkSession, root: str) -> DataFrame:
    songs, _, facts = _keyed_star(spark, root)
    return rankings.top_songs_monthly(facts, songs)


def top_artists_by_listeners(spark: SparkSession, root: str) -> DataFrame:
    _, artists, facts = _keyed_star(spark, root)
    return rankings.top_artists_by_listeners(facts, artists)


def unmatched_play_titles(spark: SparkSession, root: str) -> DataFrame:
    songs_in = t.song_records(spark, root)
    return rankings.unmatched_play_titles(t.log_events(spark, root), keyed.keyed_songs(songs_in),
                                          keyed.keyed_artists(songs_in))


def artist_weekly_trend(spark: SparkSession, root: str) -> DataFrame:
    _, _, facts = _keyed_star(spark, root)
    return rankings.artist_weekly_trend(facts)


def co_listened_song_pairs(spark: SparkSession, root: str) -> DataFrame:
    _, _, facts = _keyed_star(spark, root)
    return rankings.co_listened_song_pairs(facts)


def unmatched_play_repairs(spark: SparkSession, root: str) -> DataFrame:
    songs_in = t.song_records(spark, root)
    return repairs.unmatched_play_repairs(t.log_events(spark, root), keyed.keyed_songs(songs_in),
                                          keyed.keyed_artists(songs_in))


def peak_concurrent_plays_hourly(spark: SparkSession, root: str) -> DataFrame:
    return concurrency.peak_concurrent_plays_hourly(t.log_events(spark, root))


def shared_account_overlaps(spark: SparkSession, root: str) -> DataFrame:
    return shared_accounts.shared_account_overlaps(t.log_events(spark, root))


def unified_plays(spark: SparkSession, root: str) -> DataFrame:
    """Plays of all three log deliveries, written as one table and read back."""
    path = new_run_dir(spark, "unified_plays")
    sinks.write_parquet(history.unified_plays(t.log_events(spark, root), staged_events(spark, root),
                                              typed_csv.csv_events_typed(t.listen_csv(spark, root))), path)
    return spark.read.parquet(path)


def artist_payout_shares(spark: SparkSession, root: str) -> DataFrame:
    return summaries.artist_payout_shares(keyed_songplays(spark, root))


def listening_cube(spark: SparkSession, root: str) -> DataFrame:
    return summaries.listening_cube(keyed_songplays(spark, root), keyed_users(spark, root), keyed_songs(spark, root))


def restated_daily_plays(spark: SparkSession, root: str) -> DataFrame:
    return summaries.restated_daily_plays(t.log_events(spark, root))


# --- audits ---------------------------------------------------------------------------------

def file_manifest(spark: SparkSession, root: str) -> DataFrame:
    return audit.file_manifest(t.song_records(spark, root), t.log_events(spark, root),
                               t.log_lines(spark, root), t.listen_csv(spark, root))


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    return audit.constraint_violations(t.song_records(spark, root), t.log_events(spark, root))


def log_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    return schema_drift.log_schema_drift(t.log_lines(spark, root), staging.read_path_map(t.json_paths(spark, root)))


def song_match_report(spark: SparkSession, root: str) -> DataFrame:
    songs_in = t.song_records(spark, root)
    events = t.log_events(spark, root)
    staged = staged_events(spark, root)
    _, _, keyed_facts = _keyed_star(spark, root)
    wh_facts = warehouse.warehouse_songplays(staged, warehouse.staging_songs(songs_in))
    lake_facts = lake.lake_songplays(events, lake.lake_songs(songs_in), lake.lake_artists(songs_in))
    return audit.song_match_report(events, keyed_facts, staged, wh_facts, events, lake_facts)


# --- end-to-end loads --------------------------------------------------------------------

def keyed_star_load(spark: SparkSession, root: str) -> DataFrame:
    """Catalog then log into a fresh keyed star; returns the published row counts."""
    target = new_run_dir(spark, "keyed_star")
    return pipelines.load_keyed_star(spark, target, t.log_events(spark, root),
                                     t.song_records(spark, root))


def warehouse_star_load(spark: SparkSession, root: str) -> DataFrame:
    """Staging and star tables in a fresh database; returns their row counts."""
    location = new_run_dir(spark, "warehouse")
    database = "warehouse_" + location.rsplit("-", 1)[-1]
    paths = staging.read_path_map(t.json_paths(spark, root))
    return pipelines.build_warehouse_star(spark, database, t.log_lines(spark, root), paths,
                                          t.song_records(spark, root), location)


def lake_star_build(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_dir(spark, "lake_star")
    return pipelines.build_lake_star(spark, out, t.song_records(spark, root),
                                     t.log_events(spark, root))


def session_lookup_build(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_dir(spark, "session_lookups")
    return pipelines.build_session_lookups(spark, out, t.listen_csv(spark, root))


def strict_keyed_load(spark: SparkSession, root: str, fail: bool = False) -> DataFrame:
    """Keyed star from the files before the first one with a bad record."""
    target = new_run_dir(spark, "keyed_star")
    return strict_load.load_keyed_star_strictly(spark, target, t.song_records(spark, root), t.log_events(spark, root),
                                                f"{target}/load_report", fail)


def erase_cancelled_users(spark: SparkSession, root: str) -> DataFrame:
    """Keyed star and log without the users who cancelled; rows erased per table."""
    target, events = new_run_dir(spark, "keyed_star"), t.log_events(spark, root)
    pipelines.load_keyed_star(spark, target, events, t.song_records(spark, root))
    return erasure.erase_cancelled_users(spark, target, events, f"{target}/log_events")


def warehouse_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Types, NULLs and distinct values of all columns of a fresh warehouse."""
    location = new_run_dir(spark, "warehouse")
    database = "warehouse_" + location.rsplit("-", 1)[-1]
    paths = staging.read_path_map(t.json_paths(spark, root))
    pipelines.build_warehouse_star(spark, database, t.log_lines(spark, root), paths,
                                   t.song_records(spark, root), location)
    return profile.column_profile(spark, [f"{database}.{name}" for name in warehouse.TABLES])


def session_lookup_clustering(spark: SparkSession, root: str) -> DataFrame:
    """How the three stored lookup tables keep the rows of a partition key together."""
    out = new_run_dir(spark, "session_lookups")
    pipelines.build_session_lookups(spark, out, t.listen_csv(spark, root))
    return union_all(*[layout.clustering_report(spark, f"{out}/{name}", name, keys[0], keys[1][0])
                       for name, (_, keys) in pipelines.LOOKUP_TABLES.items()])


# The embedded Derby driver ships with Spark; an in-memory database is
# visible only inside this Spark application (no server is started).
DERBY_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def songplays_jdbc_export(spark: SparkSession, root: str, url: str | None = None,
                          table: str = "SONGPLAYS", properties: dict | None = None) -> DataFrame:
    """Keyed facts delivered to a relational table and read back.

    Without ``url`` the facts go to a private in-memory Derby database.
    """
    if url is None:
        name = new_run_dir(spark, "songplays_db").rsplit("-", 1)[-1]
        url = f"jdbc:derby:memory:songplays_{name};create=true"
        properties = {"driver": DERBY_DRIVER, **(properties or {})}
    return pipelines.export_songplays_jdbc(keyed_songplays(spark, root), url, table, properties)


# --- approximate reports ---------------------------------------------------------------

def approx_distinct_listeners_per_song(spark: SparkSession, root: str) -> DataFrame:
    _, _, facts = _keyed_star(spark, root)
    return approx.approx_distinct_listeners_per_song(facts)


def approx_session_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_session_length_quantiles(t.log_events(spark, root))


def approx_top_songs_daily(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_songs_daily(t.log_events(spark, root))


# --- models ----------------------------------------------------------------------------

def churn_prediction(spark: SparkSession, root: str) -> DataFrame:
    return ml.churn_prediction(t.log_events(spark, root))


def song_recommendations(spark: SparkSession, root: str) -> DataFrame:
    songs, _, facts = _keyed_star(spark, root)
    return ml.song_recommendations(facts, songs)


def similar_listeners(spark: SparkSession, root: str) -> DataFrame:
    _, _, facts = _keyed_star(spark, root)
    return similarity.similar_listeners(facts)


# --- side outputs of the loads, as reports ---------------------------------------------------

def keyed_load_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Input rows the keyed star refuses (NULL keys), with file, line and rule."""
    return pipelines.keyed_rejects(t.song_records(spark, root), t.log_events(spark, root))


def csv_parse_errors(spark: SparkSession, root: str) -> DataFrame:
    """CSV fields that should be numbers but are not, by file, line and column."""
    return typed_csv.csv_parse_errors(t.listen_csv(spark, root))


def extract_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Extract rows left out of the lookup tables because a key is not an integer."""
    return lookup.non_integer_keys(_ordered_extract(spark, root))
