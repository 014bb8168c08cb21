"""Operators and table builders on small hand-made rows, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starflow.functions.text import number_or_null, region_code
from starflow.functions.time import (MONDAY_ZERO, SUNDAY_ONE, SUNDAY_ZERO_TEXT, calendar_parts,
                                     from_epoch_millis)
from starflow.operators.changes import change_points
from starflow.operators.dedup import first_per_key, last_per_key
from starflow.operators.ids import dense_ids, dense_index
from starflow.plans import keyed, lookup
from starflow.plans.common import distinct_log_rows
from starflow.session import new_run_dir
from starflow.sources import sinks
from starflow.sources.tables import LOG_COLUMNS


def _parts(spark, ms, convention):
    df = spark.createDataFrame([(ms,)], "ts bigint").select(from_epoch_millis("ts").alias("t"))
    return df.select(F.col("t"), *[c.alias(n) for n, c in calendar_parts("t", convention).items()]).first()


def test_calendar_parts_and_weekday_conventions(spark):
    r = _parts(spark, 1541106106796, MONDAY_ZERO)
    assert r.t == dt.datetime(2018, 11, 1, 21, 1, 46, 796000)
    assert (r.hour, r.day, r.week, r.month, r.year, r.weekday) == (21, 1, 44, 11, 2018, 3)
    assert _parts(spark, 1541106106796, SUNDAY_ZERO_TEXT).weekday == "4"
    assert _parts(spark, 1541106106796, SUNDAY_ONE).weekday == 5
    sunday = int(dt.datetime(2018, 11, 25, 12, tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert [_parts(spark, sunday, c).weekday for c in (MONDAY_ZERO, SUNDAY_ZERO_TEXT, SUNDAY_ONE)] == [6, "0", 1]
    monday = int(dt.datetime(2018, 12, 31, 8, tzinfo=dt.timezone.utc).timestamp() * 1000)
    r = _parts(spark, monday, MONDAY_ZERO)
    assert (r.week, r.year, r.weekday) == (1, 2018, 0)


def test_number_text_parsing(spark):
    df = spark.createDataFrame([("1.54111E+12",), ("495.30731",), ("",), ("abc",), (" 12 ",), (None,),
                                ("99999999999",)], "x string")
    got = [tuple(r) for r in df.select(number_or_null("x", "bigint"), number_or_null("x", "double"),
                                       number_or_null("x", "int")).collect()]
    assert got[0] == (1541110000000, 1.54111e12, None)
    assert got[1] == (495, 495.30731, 495)
    assert got[2] == got[3] == got[5] == (None, None, None)
    assert got[4] == (12, 12.0, 12)
    assert got[6] == (99999999999, 99999999999.0, None)


def test_region_code(spark):
    df = spark.createDataFrame([("Iraix-Wilhul, GJ",), ("A, B, CD-EF",), ("NoComma",), (None,), ("X,Y",)],
                               "loc string")
    assert [r[0] for r in df.select(region_code("loc")).collect()] == ["GJ", "CD-EF", None, None, None]


def test_first_and_last_per_key(spark):
    df = spark.createDataFrame([("k", 2, "b"), ("k", 1, "a"), ("k", 3, "c"), (None, 1, "n")],
                               "k string, o int, v string")
    assert {r.v for r in first_per_key(df, ["k"], ["o"]).collect()} == {"a", "n"}
    assert {r.v for r in last_per_key(df, ["k"], ["o"]).collect()} == {"c", "n"}


def test_dense_ids_are_one_to_n_in_order(spark):
    rows = [(f, line) for f in ("b", "a", None) for line in range(7)]
    df = spark.createDataFrame(rows, "f string, line bigint")
    got = dense_ids(df, ["f"], "line", "id", start=5, block_size=3).orderBy("id").collect()
    assert [r.id for r in got] == list(range(5, 5 + len(rows)))
    assert [(r.f, r.line) for r in got] == sorted(rows, key=lambda x: (x[0] is not None, x[0] or "", x[1]))


def test_dense_index_is_zero_to_n(spark):
    df = spark.createDataFrame([(s,) for s in "abcabcxyz"], "s string").repartition(3)
    idx = sorted(r["index"] for r in dense_index(df, "s").collect())
    assert idx == list(range(6))


def test_change_points_across_buckets(spark):
    rows = [(1, 10, "free"), (1, 20, "free"), (1, 30, "paid"), (1, 40, "paid"), (1, 50, "free"),
            (2, 10, "paid")]
    df = spark.createDataFrame(rows, "u int, t bigint, level string")
    got = sorted((r.u, r.t, r.prev_value, r.is_first)
                 for r in change_points(df, ["u"], ["t"], "level", F.floor(F.col("t") / 15)).collect())
    assert got == [(1, 10, None, True), (1, 30, "free", False), (1, 50, "paid", False), (2, 10, None, True)]


def test_rows_with_a_null_elsewhere_are_not_copies(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", None)], "song string, artist string")
    df = df.withColumns({c: F.lit(None).cast("string") for c in LOG_COLUMNS if c not in df.columns})
    assert distinct_log_rows(df, F.lit(1)).count() == 2


def _songs(spark, rows):
    return spark.createDataFrame(rows, "song_id string, title string, artist_id string, year int, duration double")


def test_keyed_match_takes_smallest_song_and_exact_duration(spark):
    songs = _songs(spark, [("SO2", "T", "AR1", 0, 100.0), ("SO1", "T", "AR1", 0, 100.0),
                           ("SO3", "U", "AR1", 0, 50.0)])
    artists = spark.createDataFrame([("AR1", "Band", None, None, None)],
                                    "artist_id string, name string, location string, latitude double, longitude double")
    events = spark.createDataFrame([
        ("Band", "T", 100.0, "f1", 0), ("Band", "U", 50.00001, "f1", 1), ("Other", "T", 100.0, "f1", 2)],
        "artist string, song string, length double, src_file string, src_line bigint")
    events = (events.withColumn("page", F.lit("NextSong")).withColumn("ts", F.lit(1541106106796))
              .withColumn("userId", F.lit("5")).withColumn("level", F.lit("free"))
              .withColumn("sessionId", F.lit(1).cast("bigint")).withColumn("location", F.lit("X, Y"))
              .withColumn("userAgent", F.lit("ua")))
    got = [(r.songplay_id, r.song_id) for r in
           keyed.keyed_songplays(events, songs, artists).orderBy("songplay_id").collect()]
    assert got == [(1, "SO1"), (2, None), (3, None)]


LISTEN = "page string, ts bigint, userId bigint, level string, sessionId bigint, location string, userAgent string, " \
         "song string, artist string"


def test_quoted_csv_round_trip(spark):
    # Made-up values with a comma, doubled quotes, outer spaces and an empty field.
    rows = [('A, "B"', "  spaced  ", ""), ("Café ∆", None, "x")]
    df = spark.createDataFrame(rows, "a string, b string, c string").select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in "abc"])
    path = new_run_dir(spark, "csv")
    sinks.write_csv_quoted(df, path)
    back = sorted(tuple(r) for r in sinks.read_csv_text(spark, path, ["a", "b", "c"]).collect())
    assert back == sorted([('A, "B"', "  spaced  ", ""), ("Café ∆", "", "x")])
    text = "".join(open(p, encoding="utf-8").read() for p in __import__("glob").glob(
        path.removeprefix("file:") + "/part-*.csv"))
    assert '"A, ""B"""' in text and '"  spaced  "' in text


def _extract(spark, rows):
    cols = lookup.EXTRACT_COLUMNS + ["src_file", "src_line"]
    return spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'src_line' else 'string'}" for c in cols))


def test_lookup_order_and_last_arrival(spark):
    def row(item, song, user="10", first="Ann", last="Lee", line=0, session="182"):
        return ["Band", first, "F", item, last, "1.5", "free", "X, Y", session, song, user, "f", line]
    rows = [row("10", "ten", line=1), row("2", "two", line=2), row("1", "one-old", line=3),
            row("1", "one", line=4), row("x", "bad", line=5)]
    ex = _extract(spark, rows)
    users = lookup.session_users(ex)
    got = [r.song_title for r in lookup.session_playlist(users, 10, 182).collect()]
    assert got == ["one", "two", "ten"]
    assert lookup.non_integer_keys(ex).count() == 1


def test_listeners_in_user_id_order(spark):
    def row(user, first, line):
        return ["Band", first, "F", "0", "Same", "1.0", "free", "X, Y", "1", "Song", user, "f", line]
    ex = _extract(spark, [row("20", "Kim", 0), row("3", "Kim", 1), row("20", "Kim", 2), row("7", "Al", 3)])
    got = [(r.user_first_name, r.user_last_name) for r in
           lookup.listeners_of_song(lookup.song_listeners(ex), "Song").collect()]
    assert got == [("Kim", "Same"), ("Al", "Same"), ("Kim", "Same")]


@pytest.mark.parametrize("value,expected", [("338", 338), ("-4", -4), ("4.0", None), ("", None)])
def test_integer_keys(spark, value, expected):
    from starflow.functions.text import integer_key
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(integer_key("v")).first()[0] == expected
