"""Nearest neighbours by cosine with one-bit codes.

Every unit vector is rotated by a random orthogonal matrix and stored as the
signs of its coordinates, packed, plus one correction scalar: the inner
product of the vector with its own code. From bits and scalar the inner
product with any query is estimated without bias, with a known error bound.
Only vectors whose upper bound reaches the k-th best lower bound are compared
exactly. Queries come in blocks of bounded size against all rows.

Defined results: vectors that are NULL, zero, of another length than most, or
hold NULL or non-finite components take no part; a row is no candidate for a
query with its own id; equal scores go to the smaller id; of rows that repeat
a query's id the smallest vector is the query. An empty table gives no rows.
Only the id and the vector column are read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 4096
ROW_BLOCK = 8192
RESULT = "query_id long, vec_id long, score double"


def rotation(dim: int, seed: int = 5) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


def encode(unit: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(packed sign bits, inner product of each vector with its code)."""
    turned = unit @ turn
    return np.packbits(turned >= 0, axis=1), np.abs(turned).sum(1) / np.sqrt(unit.shape[1])


def estimate(codes: np.ndarray, own: np.ndarray, turned_queries: np.ndarray,
             width: float) -> tuple[np.ndarray, np.ndarray]:
    """(estimates, error bounds): inner products of rows and queries.

    ``width`` is the bound in standard deviations of the estimate.
    """
    dim = turned_queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=dim).astype(np.float32) * 2 - 1
    raw = signs @ turned_queries.T.astype(np.float32) / np.sqrt(dim)
    own = np.maximum(own, 1e-6)[:, None].astype(np.float32)
    error = width * np.sqrt(np.maximum(1 - own**2, 0)) / own / np.sqrt(max(dim - 1, 1))
    return raw / own, error


def _usable(vector: Column, dim: int) -> Column:
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (F.size(vector) == dim) & ~odd & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
            vector_col: str = "embedding", width: float = 4.0) -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows of largest cosine per query."""
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"),
                          F.col(vector_col).cast("array<double>").alias("v")).where("id IS NOT NULL")
    common = rows.where("size(v) > 0").groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dim = common["n"]
    rows = rows.where(_usable(F.col("v"), dim))
    queries = (rows.where(is_query).groupBy("id").agg(F.min("v").alias("v")))
    blocks = queries.count() // QUERY_BLOCK + 1
    turn = rotation(dim)
    found = None
    for b in range(blocks):
        block = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == b).toArrow()
        part = _search(rows, block, turn, k, width)
        found = part if found is None else found.unionAll(part)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int"), "vec_id", "score"))


def _matrix(column: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


def _search(rows: DataFrame, queries: pa.Table, turn: np.ndarray, k: int, width: float) -> DataFrame:
    """The k best rows of each batch for each query of one block."""
    dim = len(turn)
    query_ids = queries["id"].to_numpy()
    raw = _matrix(queries["v"], dim) if len(query_ids) else np.zeros((0, dim))
    sent = rows.sparkSession.sparkContext.broadcast((query_ids, raw))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, q = sent.value
        q_norm = np.sqrt((q * q).sum(1))
        turned = (q / q_norm[:, None]) @ turn
        for batch in batches:
            for at in range(0, len(batch), ROW_BLOCK):
                part = batch.slice(at, ROW_BLOCK)
                ids, v = part["id"].to_numpy(), np.ascontiguousarray(_matrix(part["v"], dim))
                norm = np.sqrt((v * v).sum(1))
                codes, own = encode(v / norm[:, None], turn)
                out = []
                for first in range(0, len(query_ids), 512):
                    near, error = estimate(codes, own, turned[first:first + 512], width)
                    near[ids[:, None] == query_ids[None, first:first + 512]] = -np.inf
                    low, high = near - error, near + error
                    reach = np.partition(low, len(low) - k, axis=0)[-k] if len(low) > k else np.full(low.shape[1], -np.inf)
                    for j in range(low.shape[1]):
                        pick = np.flatnonzero((high[:, j] >= reach[j]) & (near[:, j] > -np.inf))
                        exact = (v[pick] * q[first + j]).sum(1) / (norm[pick] * q_norm[first + j])
                        top = np.lexsort((ids[pick], -exact))[:k]
                        out.append((np.full(len(top), query_ids[first + j]), ids[pick][top], exact[top]))
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(c)) for c in zip(*out)], names=["query_id", "vec_id", "score"])

    return rows.mapInArrow(scan, RESULT)
