"""The manifest against a tree built level by level in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from starflow.llm import merkle


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """(root, siblings of every leaf in order)."""
    siblings, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    siblings[leaf] += [nodes[j] for j in run if j != i]
        below = [[leaf for i in run for leaf in below[i]] for run in runs]
        nodes = [_hash(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], siblings


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_manifest_matches_plain_python(spark, levels):
    # Sizes around whole blocks, one source with a single row and one without name.
    sizes = {None: 10, "a": 1, "b": 9, "é": 27, "z": 31, "": 3}
    rows = [(i * 7 % n, s, f"{s}{i}" if i else None, "clash") for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, root string").repartition(4)
    leaves = docs.withColumn("leaf", merkle.leaf_digest([F.col("doc_id"), F.col("text")]))
    got = (merkle.manifest(leaves, levels).withColumn("whole", merkle.fold("row.leaf", "witness"))
           .withColumn("other", merkle.fold(F.sha2(F.col("row.leaf"), 256), "witness")).collect())

    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = {}
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        mine = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0], _hash(part(r[0]), part(r[2]))))
        trees[source] = _tree([_hash(part(r[0]), part(r[2])) for r in mine])
    root, above = _tree([t[0] for t in trees.values()])
    expected = [(str(source), subroot, root, _hash(*mine, *further))
                for (source, (subroot, siblings)), further in zip(trees.items(), above) for mine in siblings]
    found = [(str(r.row.source), r.subroot, r.root, r.whole.siblings) for r in got]
    assert sorted(found) == sorted(expected)
    assert all(r.whole.root == root != r.other.root and r.row.root == "clash" for r in got)


def test_empty_table_has_no_manifest(spark):
    leaves = spark.createDataFrame([], "doc_id long, source string, leaf string")
    assert merkle.manifest(leaves).count() == 0
