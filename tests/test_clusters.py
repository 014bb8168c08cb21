"""Connected-component clusters against a union-find over the same rows."""

from collections import Counter

import pytest

from starflow import jobs
from starflow.operators.graph import connected_components
from starflow.plans import master_catalog
from tests.conftest import data_dir
from tests.oracle import duck


def _components(pairs, members):
    parent = {m: m for m in members}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for m, k in pairs:
        by_key.setdefault(k, []).append(m)
    for ms in by_key.values():
        for m in ms[1:]:
            a, b = find(ms[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for m in members:
        groups.setdefault(find(m), []).append(m)
    out = {}
    for ms in groups.values():
        for m in ms:
            out[m] = (min(ms), len(ms))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_recording_clusters(spark, scale):
    root = data_dir(scale)
    rows = duck(root).sql("SELECT song_id, title, artist_name, duration FROM song_records "
                          "WHERE song_id IS NOT NULL").fetchall()
    members = {r[0] for r in rows}
    pairs = [(r[0], (r[1], r[2], r[3])) for r in rows
             if r[1] is not None and r[2] is not None and r[3] is not None]
    exp = _components(pairs, members)
    got = {r.song_id: (r.cluster_id, r.cluster_size)
           for r in jobs.recording_clusters(spark, root).collect()}
    assert got == exp
    assert any(size > 1 for _, size in exp.values())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_artist_alias_clusters(spark, scale):
    root = data_dir(scale)
    rows = duck(root).sql("SELECT artist_id, artist_name FROM song_records "
                          "WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL").fetchall()
    members = {r[0] for r in rows}
    pairs = [(a, p.strip(" ")) for a, n in rows for p in n.split(";") if p.strip(" ")]
    exp = _components(pairs, members)
    got = {r.artist_id: (r.cluster_id, r.cluster_size)
           for r in jobs.artist_alias_clusters(spark, root).collect()}
    assert got == exp


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_master_catalog(spark, scale):
    root = data_dir(scale)
    cluster = {r.song_id: r.cluster_id for r in jobs.recording_clusters(spark, root).collect()}
    plays = Counter(cluster.get(r.song_id) for r in jobs.keyed_songplays(spark, root).collect())
    columns = ("title", "artist_id", "artist_name", "artist_location", "year", "duration")
    exp = {c: dict.fromkeys(columns) for c in cluster.values()}
    for song_id, *values in duck(root).sql(f"SELECT song_id, {', '.join(columns)} FROM song_records "
                                           "WHERE song_id IS NOT NULL ORDER BY src_file, src_line").fetchall():
        row = exp[cluster[song_id]]
        for c, v in zip(columns, values):
            if row[c] is None and v and (c != "duration" or 0 < v < float("inf")):
                row[c] = v
    sizes = Counter(cluster.values())
    got = {r.song_id: r for r in jobs.master_song_catalog(spark, root).collect()}
    assert got.keys() == exp.keys()
    for c, row in exp.items():
        assert {k: got[c][k] for k in columns} == row
        assert (got[c].merged_ids, got[c].plays) == (sizes[c], plays[c])


def test_facts_point_to_the_master_row(spark):
    facts = spark.createDataFrame([(1, "b", "x"), (2, None, None), (3, "c", "z")], "id int, song_id string, artist_id string")
    clusters = spark.createDataFrame([("a", "a"), ("b", "a"), ("c", "c")], "song_id string, cluster_id string")
    master = spark.createDataFrame([("a", "y"), ("c", None)], "song_id string, artist_id string")
    got = master_catalog.repointed_songplays(facts, clusters, master).orderBy("id").collect()
    assert [tuple(r) for r in got] == [(1, "a", "y"), (2, None, None), (3, "c", None)]


def test_long_chain_converges(spark):
    # A path a0-a1-...-a30 through shared keys needs many label rounds.
    rows = [(f"a{i:02d}", f"k{i}") for i in range(31)] + [(f"a{i:02d}", f"k{i - 1}") for i in range(1, 31)]
    rows.append(("solo", None))
    df = spark.createDataFrame(rows, "member string, key string")
    got = {r.member: r.component for r in connected_components(df).collect()}
    assert set(got.values()) == {"a00", "solo"}
    assert got["a30"] == "a00"
