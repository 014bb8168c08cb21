"""Similarity, churn model and recommendations checked against exact answers."""

import itertools

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from starflow import jobs
from starflow.plans import keyed
from tests.conftest import data_dir
from tests.oracle import duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_similar_listeners_bounds(spark, scale):
    root = data_dir(scale)
    rows = duck(root).sql(f"SELECT DISTINCT user_id, song_id FROM ({keyed.KEYED_SONGPLAYS_SQL}) "
                          "WHERE song_id IS NOT NULL").fetchall()
    sets = {}
    for u, s in rows:
        sets.setdefault(u, set()).add(s)
    sets = {u: s for u, s in sets.items() if len(s) >= 5}
    exact = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j > 0:
            exact[(a, b)] = j
    got = {(r.user_a, r.user_b): r.similarity_estimate
           for r in jobs.similar_listeners(spark, root).collect()}
    for pair, j in exact.items():
        if j >= 0.6:
            assert pair in got
    for pair, est in got.items():
        assert exact.get(pair, 0.0) >= 0.4
        assert abs(est - exact[pair]) <= 0.1


def test_similar_listeners_finds_made_up_pairs(spark):
    # Made-up listeners: u1 and u2 share 9 of 11 songs, u3 shares none.
    songs = [f"S{i:02d}" for i in range(12)]
    rows = ([(1, s) for s in songs[:10]] + [(2, s) for s in songs[1:11]]
            + [(3, f"T{i}") for i in range(8)])
    plays = spark.createDataFrame(rows, "user_id bigint, song_id string")
    from starflow.plans.similarity import similar_listeners
    got = {(r.user_a, r.user_b): r.similarity_estimate for r in similar_listeners(plays).collect()}
    assert got == {(1, 2): pytest.approx(9 / 11)}


def test_few_pairs_of_listeners_are_compared(spark):
    # Made-up listeners: all play the same five hits; each two neighbours share seven more songs.
    from starflow.plans import similarity
    rows = [(u, f"hit{i}") for u in range(60) for i in range(5)]
    rows += [(u, f"song{u // 2}-{i}") for u in range(60) for i in range(7)]
    rows += [(u, f"own{u}-{i}") for u in range(60) for i in range(2)]
    plays = spark.createDataFrame(rows, "user_id bigint, song_id string")
    rare = similarity.rare_songs(similarity.user_song_sets(plays), 0.5)
    assert similarity.candidate_pairs(rare, 0.5).count() == 30
    got = {(r.user_a, r.user_b): r.similarity_estimate for r in similarity.similar_listeners(plays).collect()}
    assert got == {(u, u + 1): pytest.approx(12 / 16) for u in range(0, 60, 2)}


def test_churn_model_runs_after_an_observed_query(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    rows = jobs.churn_prediction(spark, data_dir("sf0.001")).collect()
    assert rows and all(0 <= r.churn_probability <= 1 for r in rows)


def test_recommendations_exclude_played(spark):
    root = data_dir("sf0.01")
    recs = jobs.song_recommendations(spark, root)
    played = duck(root).sql(f"SELECT DISTINCT user_id, song_id FROM ({keyed.KEYED_SONGPLAYS_SQL}) "
                            "WHERE song_id IS NOT NULL").fetchall()
    played = set(played)
    got = recs.collect()
    assert got
    assert not [r for r in got if (r.user_id, r.song_id) in played]
    per_user = {}
    for r in got:
        per_user.setdefault(r.user_id, []).append(r.rank)
    assert all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= 10 for v in per_user.values())
