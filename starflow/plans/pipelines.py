"""End-to-end loads: files-to-tables runs of the four data products.

* keyed star: first-wins dimensions, users upserted, dense fact ids; rows
  that break NOT NULL keys go to a rejected-rows table; all tables of a run
  are published together as one version (:mod:`starflow.plans.publish`).
* warehouse star: typed staging tables, then distinct inserts, all appended
  to catalog tables; unparseable lines are quarantined.
* lake star: five Parquet folders replaced on every run; facts join the
  dimension folders as written.
* session lookups: a quoted CSV extract and three clustered lookup tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starflow.functions.text import has_user, user_id_of
from starflow.operators.constraints import assert_no_violations, rejected_rows
from starflow.operators.ids import dense_ids
from starflow.operators.merge import upsert_columns
from starflow.plans import keyed, lake, lookup, warehouse
from starflow.plans.common import ARRIVAL, filter_plays, keyed_plays
from starflow.plans.publish import (SNAPSHOT_SUFFIX, commit, current_version, last_fact_id,
                                    read_commit, read_versioned, version_dir)
from starflow.sources import catalog, sinks, staging

KEYED_TABLES = ["songs", "artists", "users", "time", "songplays"]
# Insert-only tables keep only each run's new rows per version.
KEYED_APPEND_ONLY = {"songs", "artists", "time", "songplays"}
KEYED_KEYS = {"songs": ["song_id"], "artists": ["artist_id"], "time": ["start_time"]}
# The time table is read by every load (to skip known timestamps), so every
# this many versions it is also stored whole.
TIME_SNAPSHOT_EVERY = 16


def read_keyed_table(spark: SparkSession, root: str, table: str,
                     before: int | None = None, versions: list[int] | None = None,
                     schema: StructType | None = None) -> DataFrame | None:
    """Content of a published keyed-star table (as of versions below ``before``)."""
    return read_versioned(spark, root, table, append_only=table in KEYED_APPEND_ONLY,
                          before=before, versions=versions, schema=schema)


def _new_only(batch: DataFrame, current: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    if current is None:
        return batch
    return batch.join(current.select(*keys), list(keys), "left_anti")


def keyed_rejects(song_records: DataFrame | None, events: DataFrame) -> DataFrame:
    """Input rows that break a NOT NULL key, with source file, line and rule."""
    plays = filter_plays(events)
    out = rejected_rows(plays, "songplays", {"start_time_not_null": F.col("ts").isNull(),
                                              "user_id_not_null": ~has_user("userId")}, ARRIVAL)
    if song_records is not None:
        cand = keyed.first_records(song_records)
        out = (rejected_rows(cand, "songs", {"song_id_not_null": F.col("song_id").isNull()}, ARRIVAL)
               .unionByName(rejected_rows(cand, "artists",
                                          {"artist_id_not_null": F.col("artist_id").isNull()},
                                          ARRIVAL))
               .unionByName(out))
    return out


def merge_catalog(spark: SparkSession, target_root: str, version: int, song_records: DataFrame) -> dict[str, int]:
    """Write the songs and artists that ``song_records`` add, and the match
    candidates of the whole catalog, into a version; returns the added counts."""
    vdir, earlier, added, whole = version_dir(target_root, version), list(range(1, version)), {}, []
    for name, build in (("songs", keyed.keyed_songs), ("artists", keyed.keyed_artists)):
        known = read_keyed_table(spark, target_root, name, before=version, versions=earlier)
        sinks.write_parquet(_new_only(build(song_records), known, KEYED_KEYS[name]), f"{vdir}/{name}")
        delta = spark.read.parquet(f"{vdir}/{name}")
        added[name] = delta.count()
        whole.append(delta if known is None else known.unionByName(delta))
    sinks.write_parquet(keyed.song_candidates(*whole), f"{vdir}/candidates")
    return added


def load_keyed_star(spark: SparkSession, target_root: str, events: DataFrame,
                    song_records: DataFrame | None = None,
                    order: Sequence[str] = tuple(ARRIVAL), version: int | None = None,
                    strict: bool = False) -> DataFrame:
    """Merge one batch into the keyed star and publish a new version.

    ``order`` is the arrival order of rows; its last column is the line in
    the file and the others give the file order (also used for fact ids).
    With ``song_records`` the catalog is merged first. ``version`` pins the
    version to write (a replayed stream batch rewrites the same version
    from the versions before it, so a replay never applies a batch twice).
    A ``strict`` load raises before it writes anything if a row breaks a NOT
    NULL key; otherwise such rows go to the rejected table.
    Returns the published row counts (table_name, row_count).
    """
    order = list(order)
    if strict:
        assert_no_violations(keyed_rejects(song_records, events).groupBy(
            "table_name", F.col("rule").alias("constraint_name")).agg(F.count(F.lit(1)).alias("violations")))
    if version is None:
        version = (current_version(spark, target_root) or 0) + 1
    vdir = version_dir(target_root, version)
    # Versions are written one after the other, so all earlier ones exist.
    earlier = list(range(1, version))
    prev_version = version - 1 or None
    prev_counts = ({} if prev_version is None else
                   {r.table_name: r.row_count for r in read_commit(spark, target_root, prev_version).collect()})
    new: dict[str, DataFrame] = {}
    added = {} if song_records is None else merge_catalog(spark, target_root, version, song_records)
    # The match candidates change only with the catalog; the newest copy is reused.
    candidates = read_versioned(spark, target_root, "candidates", before=version + 1,
                                newest_with_table=True)
    if candidates is None:
        raise ValueError("load the song catalog (song_records) before any log batch")
    plays = keyed_plays(events)
    times = keyed.keyed_time(events)
    known_time = read_keyed_table(spark, target_root, "time", before=version, versions=earlier,
                                  schema=times.schema)
    new["time"] = _new_only(times, known_time, ["start_time"])
    user_rows = plays.select(user_id_of("userId").alias("user_id"),
                             F.col("firstName").alias("first_name"),
                             F.col("lastName").alias("last_name"), "gender", "level", *order)
    users = upsert_columns(read_keyed_table(spark, target_root, "users", before=version, versions=earlier,
                                            schema=user_rows.drop(*order).schema),
                           user_rows, ["user_id"], ["level"], order)
    start = (last_fact_id(spark, target_root, prev_version) if prev_version else 0) + 1
    facts = dense_ids(plays, order[:-1], order[-1], "songplay_id", start=start)
    new["songplays"] = keyed.songplay_rows(facts, candidates)

    tables = {f"{vdir}/{name}": new[name] for name in ("time", "songplays")}
    tables |= {f"{vdir}/users": users, f"{vdir}/rejected": keyed_rejects(song_records, events)}
    written = sinks.write_together(tables)
    if version % TIME_SNAPSHOT_EVERY == 0:
        delta = spark.read.parquet(f"{vdir}/time")
        whole = delta if known_time is None else known_time.unionByName(delta)
        sinks.write_parquet(whole, f"{vdir}/time{SNAPSHOT_SUFFIX}")
    written |= {f"{vdir}/{name}": n for name, n in added.items()}
    counts = {name: written.get(f"{vdir}/{name}", 0) + (prev_counts.get(name, 0) if name in KEYED_APPEND_ONLY else 0)
              for name in KEYED_TABLES}
    commit(spark, target_root, version, counts, start - 1 + written[f"{vdir}/songplays"])
    return read_commit(spark, target_root, version)


def build_warehouse_star(spark: SparkSession, database: str, log_lines: DataFrame,
                         paths: list[str], song_records: DataFrame,
                         location: str | None = None) -> DataFrame:
    """Stage raw lines and song records, then append the five star tables.

    Every table is appended, staging included, so a second run doubles all
    counts. Fact ids continue after the largest stored id. Returns the row
    count of each table written.
    """
    catalog.use_namespace(spark, database, location)
    db = database
    # Types are fixed before the first load, which then cannot change them.
    catalog.create_tables(spark, {f"{db}.{name}": columns for name, columns in warehouse.TABLES.items()})
    staged = staging.stage_events(log_lines, paths)
    sinks.append_rows(staging.quarantine_lines(log_lines), f"{db}.log_line_quarantine")
    sinks.append_rows(staged, f"{db}.staging_events")
    sinks.append_rows(warehouse.staging_songs(song_records), f"{db}.staging_songs")
    stage_e = spark.table(f"{db}.staging_events")
    stage_s = spark.table(f"{db}.staging_songs")
    sinks.append_rows(warehouse.warehouse_songs(stage_s), f"{db}.songs")
    sinks.append_rows(warehouse.warehouse_artists(stage_s), f"{db}.artists")
    sinks.append_rows(warehouse.warehouse_users(stage_e), f"{db}.users")
    sinks.append_rows(warehouse.warehouse_time(stage_e), f"{db}.time")
    facts = warehouse.warehouse_songplays(stage_e, stage_s)
    top = spark.table(f"{db}.songplays").agg(F.max("songplay_id")).first()[0]
    if top is not None:
        facts = facts.withColumn("songplay_id", F.col("songplay_id") + F.lit(top + 1))
    # The largest stored id is fetched as a number first, so the append
    # never reads the table it writes.
    sinks.append_rows(facts, f"{db}.songplays")
    counts = [(n, spark.table(f"{db}.{n}").count()) for n in warehouse.TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def build_lake_star(spark: SparkSession, output_root: str, song_records: DataFrame,
                    events: DataFrame) -> DataFrame:
    """Replace the five lake folders; returns row counts read back from each."""
    lake.write_lake_table(lake.lake_songs(song_records), output_root, "songs")
    lake.write_lake_table(lake.lake_artists(song_records), output_root, "artists")
    lake.write_lake_table(lake.lake_users(events), output_root, "users")
    lake.write_lake_table(lake.lake_time(events), output_root, "time")
    facts = lake.lake_songplays(events, lake.read_lake_table(spark, output_root, "songs"),
                                lake.read_lake_table(spark, output_root, "artists"))
    lake.write_lake_table(facts, output_root, "songplays")
    counts = [(n, lake.read_lake_table(spark, output_root, n).count())
              for n in ["songs", "artists", "users", "time", "songplays"]]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


LOOKUP_TABLES = {
    "music_session_items": (lookup.session_items, lookup.SESSION_ITEMS_KEYS),
    "music_session_users": (lookup.session_users, lookup.SESSION_USERS_KEYS),
    "music_users_listened_to_song": (lookup.song_listeners, lookup.SONG_LISTENERS_KEYS),
}


def build_session_lookups(spark: SparkSession, output_root: str, listen_csv: DataFrame) -> DataFrame:
    """Quoted CSV extract, three clustered lookup tables and a bad-key report.

    Each lookup table keeps one row per key, so a rerun into the same
    folder gives the same tables. Returns the row count of each table.
    """
    root = output_root.rstrip("/")
    extract = lookup.event_extract(listen_csv, keep_order=True)
    sinks.write_csv_quoted(extract.select(*lookup.EXTRACT_COLUMNS), f"{root}/event_extract")
    sinks.write_parquet(lookup.non_integer_keys(extract), f"{root}/non_integer_keys")
    counts = [("event_extract", sinks.read_csv_text(spark, f"{root}/event_extract",
                                                    lookup.EXTRACT_COLUMNS).count())]
    for name, (build, keys) in LOOKUP_TABLES.items():
        sinks.write_clustered(build(extract), f"{root}/{name}", keys[0], keys[1])
        counts.append((name, spark.read.parquet(f"{root}/{name}").count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def export_songplays_jdbc(songplays: DataFrame, url: str, table: str,
                          properties: dict | None = None) -> DataFrame:
    """Replace a relational table with the facts and read it back."""
    sinks.write_jdbc(songplays, url, table, mode="overwrite", properties=properties)
    back = sinks.read_jdbc(songplays.sparkSession, url, table, properties, split_column='"songplay_id"')
    return back.select(*[F.col(c.upper()).alias(c) if c.upper() in back.columns else F.col(c)
                         for c in keyed.SONGPLAY_COLUMNS])
