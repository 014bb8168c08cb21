"""A Merkle manifest of a data set with a witness for every row.

The leaves of a source, in order of doc_id, form a tree in which every ``ARITY``
consecutive nodes hash to one, until a single node remains: the source's
subroot. The subroots form the data set's root in the same way. A row's witness
holds its siblings on the way up, so one row can be checked without the others.

Leaves are appended one by one to aligned blocks, which a fixed number of levels
fills exactly. A finished
run of siblings closes: its members extend the witnesses of all leaves below
them and become one subtree of the next level. Blocks grow in parallel. Their
roots are then appended in the same way, until one block holds a whole source,
and the witnesses from there extend those of the leaves.

Defined results: a NULL field hashes as ``-``; NULL sources form one source,
before all others; NULL doc_ids come first; equal doc_ids are ordered by their
leaves; repeated rows are leaves of their own; an empty table gives no rows. All
columns of the leaves pass through.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starflow.session import new_run_dir

ARITY = 3


def leaf_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 (hex) of the fields, each as its length in bytes, ":" and value."""
    text = [f.cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _parent(nodes: Iterable[bytes]) -> bytes:
    return sha256("".join(n.hex() for n in nodes).encode()).digest()


class Witnesses:
    """Appends leaves and extends the witness of each as its siblings arrive.

    A witness has one entry per level: a byte with the node's place and the
    number of its siblings, then the siblings.
    """

    def __init__(self) -> None:
        self.of_leaf: list[bytes] = []
        self.open: list[list[tuple[bytes, int]]] = [[]]  # by level: (digest, first leaf)

    def append(self, digest: bytes) -> None:
        self.of_leaf.append(b"")
        self._add(0, digest, len(self.of_leaf) - 1)

    def _add(self, level: int, digest: bytes, first: int) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append((digest, first))
        if len(self.open[level]) == ARITY:
            self._close(level)

    def _close(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        digests = [d for d, _ in run]
        # Lower levels hold nothing open at this point, so the run ends at the last leaf.
        ends = [first for _, first in run[1:]] + [len(self.of_leaf)]
        for place, ((_, first), end) in enumerate(zip(run, ends)):
            step = bytes([place << 4 | len(run) - 1]) + b"".join(digests[:place] + digests[place + 1:])
            for leaf in range(first, end):
                self.of_leaf[leaf] += step
        self._add(level + 1, _parent(digests), run[0][1])

    def root(self, levels: int | None) -> bytes:
        """Close everything: up to ``levels``, or until one node remains."""
        level = 0
        while level < levels if levels is not None else len(self.open[level]) != 1 or any(self.open[level + 1:]):
            if self.open[level]:
                self._close(level)
            level += 1
        return self.open[level][0][0]


def _append_blocks(batches: Iterable[pa.RecordBatch], levels: int) -> Iterator[pa.RecordBatch]:
    """Add witness and root within its block to every row; rows come in order."""
    size = ARITY**levels
    key, rows, block, total = None, [], Witnesses(), 0

    def finished() -> Iterator[pa.RecordBatch]:
        root = block.root(levels if total > size else None)
        table = pa.Table.from_batches(rows).combine_chunks()
        table = table.append_column("witness", pa.array(block.of_leaf, pa.binary()))
        table = table.append_column("root", pa.array([root] * len(table), pa.binary()))
        yield from table.to_batches()

    for batch in batches:
        first = 0
        ranks, digests = batch["rank"].to_pylist(), batch["digest"].to_pylist()
        for i, (group, rank) in enumerate(zip(batch["grp"].to_pylist(), ranks)):
            if (group, rank // size) != key:
                if i > first:
                    rows.append(batch.slice(first, i - first))
                if rows:
                    yield from finished()
                key, rows, block, first = (group, rank // size), [], Witnesses(), i
                total = batch["total"][i].as_py()
            block.append(digests[i])
        rows.append(batch.slice(first))
    if rows:
        yield from finished()


def _numbered(nodes: DataFrame, order: Sequence[str], path: str) -> DataFrame:
    """Add rank (from 0) and total within each group, in order.

    Only a table with one row per group and partition is summed up in order.
    """
    order = ["grp", *order]
    (nodes.repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("place", F.monotonically_increasing_id()).write.parquet(path))
    stored = nodes.sparkSession.read.parquet(path).withColumn("part", F.shiftright("place", 33))
    parts = stored.groupBy("grp", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("grp")
    parts = parts.select("grp", "part", (F.sum("n").over(group.orderBy("part")) - F.col("n") - F.col("first"))
                         .alias("shift"), F.sum("n").over(group).alias("total"))
    return stored.join(parts, ["grp", "part"]).withColumn("rank", F.col("place") + F.col("shift"))


def _witnessed(nodes: DataFrame, levels: int, path: str) -> DataFrame:
    """Add witness and root to nodes with grp, rank, total, digest and row."""
    size = ARITY**levels
    schema = StructType(nodes.schema.fields).add("witness", "binary").add("root", "binary")
    (nodes.repartition("grp", F.floor(F.col("rank") / size)).sortWithinPartitions("grp", "rank")
     .mapInArrow(lambda batches: _append_blocks(batches, levels), schema).write.parquet(path))
    lower = nodes.sparkSession.read.schema(schema).parquet(path)
    if not lower.where(F.col("total") > size).limit(1).count():
        return lower
    above = F.floor(F.col("rank") / size)
    roots = lower.where(F.col("rank") % size == 0).select(
        "grp", above.alias("rank"), F.ceil(F.col("total") / size).alias("total"),
        F.col("root").alias("digest"), F.lit(None).cast("int").alias("row"))
    upper = _witnessed(roots, levels, f"{path}-above").select(
        "grp", F.col("rank").alias("block"), F.col("witness").alias("further"), F.col("root").alias("top"))
    return (lower.withColumn("block", above).join(upper, ["grp", "block"])
            .withColumn("witness", F.concat("witness", "further"))
            .withColumn("root", F.col("top")).select(*lower.columns))


def manifest(leaves: DataFrame, levels: int = 8) -> DataFrame:
    """(row, witness, subroot, root) for every row of ``leaves``.

    ``leaves`` needs doc_id, source and leaf (hex); row holds all its columns.
    A block has ``ARITY ** levels`` leaves, all handled by one task.
    Digests are computed once: every step is stored in the shared folder.
    """
    spark = leaves.sparkSession
    path = new_run_dir(spark, "manifest")
    group = F.coalesce(F.concat(F.lit("s"), F.col("source")), F.lit(""))
    leaves.select(group.alias("grp"), F.col("doc_id").alias("first_key"), F.unhex("leaf").alias("digest"),
                  F.struct(*[F.col(f"`{c}`") for c in leaves.columns]).alias("row")).write.parquet(f"{path}/leaves")
    columns = ("grp", "rank", "total", "digest", "row")
    ranked = _numbered(spark.read.parquet(f"{path}/leaves"), ["first_key", "digest"], f"{path}/ranked")
    rows = _witnessed(ranked.select(*columns), levels, f"{path}/rows")

    subroots = (rows.where("rank = 0").select(F.lit("").alias("grp"), F.col("grp").alias("first_key"),
                                              F.col("root").alias("digest"), F.col("grp").alias("row")))
    sources = _numbered(subroots, ["first_key"], f"{path}/sources")
    top = _witnessed(sources.select(*columns), levels, f"{path}/top").select(
        F.col("row").alias("grp"), F.col("witness").alias("further"), F.col("root").alias("whole"))
    return rows.join(top, "grp").select(
        "row", F.concat("witness", "further").alias("witness"),
        F.lower(F.hex("root")).alias("subroot"), F.lower(F.hex("whole")).alias("root"))


@F.arrow_udf(StructType().add("root", "string").add("siblings", "string"))
def fold(leaf: pa.Array, witness: pa.Array) -> pa.Array:
    """The root that a leaf (hex) leads to, and a digest of the siblings used."""
    out = []
    for node, path in zip(leaf.to_pylist(), witness.to_pylist()):
        digest, siblings, at = bytes.fromhex(node), [], 0
        while at < len(path):
            place, n = divmod(path[at], 16)
            others = [path[at + 1 + 32 * i:at + 33 + 32 * i] for i in range(n)]
            digest = _parent([*others[:place], digest, *others[place:]])
            siblings += others
            at += 1 + 32 * n
        out.append({"root": digest.hex(), "siblings": _parent(siblings).hex()})
    return pa.array(out, pa.struct([("root", pa.string()), ("siblings", pa.string())]))
