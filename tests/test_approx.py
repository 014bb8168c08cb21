"""Approximate reports checked against exact answers and their error bounds."""

import math

import pytest

from starflow import jobs
from starflow.plans import activity, keyed
from tests.conftest import data_dir
from tests.oracle import duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_listeners_within_bounds(spark, scale):
    root = data_dir(scale)
    exact = dict(((s, (u, p)) for s, u, p in duck(root).sql(
        f"SELECT song_id, count(DISTINCT user_id), count(*) FROM ({keyed.KEYED_SONGPLAYS_SQL}) "
        "WHERE song_id IS NOT NULL GROUP BY 1").fetchall()))
    got = {r.song_id: (r.listeners_estimate, r.plays)
           for r in jobs.approx_distinct_listeners_per_song(spark, root).collect()}
    assert set(got) == set(exact)
    for song, (est, plays) in got.items():
        users, n = exact[song]
        assert plays == n
        if users < 50:
            assert est == users
        assert abs(est - users) <= 0.05 * users


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_session_quantiles_within_rank_error(spark, scale):
    root = data_dir(scale)
    rows = duck(root).sql(
        "SELECT CAST(started_at AS DATE) AS day, "
        "epoch_ms(ended_at) - epoch_ms(started_at) AS ms "
        f"FROM ({activity.SESSION_SUMMARY_SQL})").fetchall()
    by_day = {}
    for day, ms in rows:
        by_day.setdefault(day, []).append(ms / 1000.0)
    got = jobs.approx_session_length_quantiles(spark, root).collect()
    assert {r.day for r in got} == set(by_day)
    for r in got:
        values = sorted(by_day[r.day])
        n = len(values)
        assert r.sessions == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{v} is not a session duration of {r.day}"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters_within_bounds(spark, scale):
    root = data_dir(scale)
    con = duck(root)
    plays = ("SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, song, artist FROM log_events "
             "WHERE page = 'NextSong' AND ts IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL")
    totals = dict(con.sql(f"SELECT day, count(*) FROM ({plays}) GROUP BY 1").fetchall())
    counts = {(d, s, a): n for d, s, a, n in con.sql(
        f"SELECT day, song, artist, count(*) FROM ({plays}) GROUP BY ALL").fetchall()}
    got = {(r.day, r.song, r.artist): r.plays_estimate
           for r in jobs.approx_top_songs_daily(spark, root).collect()}
    for key, n in counts.items():
        total = totals[key[0]]
        if n >= 0.01 * total:
            assert key in got
        if n < 0.009 * total:
            assert key not in got
    for key, est in got.items():
        assert abs(est - counts[key]) <= 0.001 * totals[key[0]] + 1e-9


def test_misra_gries_fold_keeps_its_error_bound(monkeypatch):
    import pandas as pd
    from starflow.plans import approx
    monkeypatch.setattr(approx, "SUMMARY_COUNTERS", 3)
    # Made-up plays of one day in two batches: songs a..f with skewed counts.
    plays = list("aaaaaaaaaabbbbbbcccddef")
    batches = [pd.DataFrame({"day": ["d"] * len(p), "song": p, "artist": ["x"] * len(p)})
               for p in (plays[:11], plays[11:])]
    summary = next(approx._partition_summaries(iter(batches)))
    est = dict(zip(summary.song, summary.n))
    true = {s: plays.count(s) for s in set(plays)}
    bound = len(plays) / (3 + 1)
    assert len(est) <= 3
    for s, n in true.items():
        assert n - bound <= est.get(s, 0) <= n
