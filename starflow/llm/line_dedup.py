"""Remove passages of whole lines that other documents repeat.

Texts are read as lines; a long line is wrapped at its sentence ends, so
passages are also found in texts without line breaks. A passage is a run of
lines with at least ``min_words`` words, be it one line or many.

Chunks of lines are defined by content: a window of ``min_words`` words rolls
over the line hashes of a text, and the smallest hash in the window heads a
chunk. Lines moved to another place keep their chunk heads, and every passage,
however short, holds one. Heads that occur again are the seeds. From a seed the
match grows line by line: the runs of lines around it, from each line onwards
and back, are compared by a cryptographic digest, and together they cover a
shared passage up to its first and last line. All but the first occurrence (by
doc_id) of each run are removed, so every removed line stays in an earlier
place.

Only the hashes of chunk heads are exchanged for all texts.

Defined results: NULL stays NULL and empty stays empty; every document stays,
with an empty text if all of it is repeated; rows with equal doc_id and text
count as one document; an empty table stays empty. Other columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starflow.llm.words import joined, run_hashes
from starflow.session import new_run_dir


def line_runs(data: bytes, sizes: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """(text, first, last, head, hash) of runs of lines in joined texts.

    They are the shortest runs with ``min_words`` words from each line onwards
    and from each line back. first and last are a run's place in ``data``,
    without the closing separator. head is the number, in its text, of the line
    that heads the chunk in the run, and hash that line's hash.
    """
    b = np.frombuffer(data, np.uint8)
    stop = np.zeros(len(b) + 1, bool)
    stop[-1] = True
    stop[:-1] = b == 10
    sentence = (b[:-1] == 46) | (b[:-1] == 33) | (b[:-1] == 63)
    stop[1:-1] |= (b[1:] == 32) & sentence
    last = np.flatnonzero(stop)
    first = np.concatenate(([0], last[:-1] + 1))
    text = np.searchsorted(sizes, first, "right") - 1

    word = (b != 32) & ((b < 9) | (b > 13))
    word[1:] &= ~word[:-1]
    words = np.searchsorted(np.flatnonzero(word), np.append(first, len(b)))
    onwards = np.searchsorted(words, words[:-1] + min_words) - 1
    back = np.searchsorted(words, words[1:] - min_words, "right") - 1
    a = np.flatnonzero(onwards < len(text))
    a = a[text[onwards[a]] == text[a]]
    z = np.flatnonzero(back >= 0)
    z = z[(text[back[z]] == text[z]) & (onwards[back[z]] < z)]
    begin, end = np.concatenate((a, back[z])), np.concatenate((onwards[a], z))
    hashes = run_hashes(b, first, last)
    head = _smallest(hashes, np.diff(words), back, onwards[begin])
    return text[begin], first[begin], last[end], head - np.searchsorted(text, text[begin]), hashes[head]


def _smallest(hashes: np.ndarray, words: np.ndarray, back: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The line with the smallest hash in each window back[end]..end.

    A line's hash is halved once for each of its words, so heads fall on long
    lines, which seldom recur by chance. Among equal lines the first counts.
    """
    size = hashes >> np.minimum(words, 40).astype(np.uint64)
    size[words == 0] = np.iinfo(np.uint64).max
    order = np.argsort(size, kind="stable")
    rank = np.full(len(order) + 1, len(order))
    rank[order] = np.arange(len(order))
    edges = np.stack((back[end], end + 1), 1).ravel()
    return order[np.minimum.reduceat(rank, edges)[::2]] if len(end) else end


def _slices(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Batches of few rows, so that few texts are held as Python strings."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _chunk_heads(docs: DataFrame, min_words: int) -> DataFrame:
    """(key, hash): one row per chunk of each text."""
    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            keys = batch[0].to_numpy()
            for at, data, sizes in joined(batch[1].to_pylist()):
                text, _, _, head, h = line_runs(data, sizes, min_words)
                _, chunk = np.unique((text << 32) + head, return_index=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys[at + text[chunk]]), pa.array(h[chunk].view(np.int64))],
                                                 names=["key", "hash"])

    return docs.select("key", "text").mapInArrow(split, "key long, hash long")


def _runs_around(candidates: DataFrame, min_words: int) -> DataFrame:
    """(key, doc_id, span, digest) of all runs around a repeated chunk head.

    ``candidates`` has key, doc_id, text and heads, the hashes of repeated ones.
    A span is a run's first byte in its text and, in the lower half, the byte
    after its separator.
    """
    def pick(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            keys, ids, heads = batch[0].to_pylist(), batch[1].to_pylist(), batch[3]
            for at, data, sizes in joined(batch[2].to_pylist()):
                text, first, last, _, h = line_runs(data, sizes, min_words)
                keep = np.zeros(len(text), bool)
                order = np.argsort(text, kind="stable")
                cuts = np.searchsorted(text[order], np.arange(len(sizes)))
                for i in range(len(sizes) - 1):
                    mine = order[cuts[i]:cuts[i + 1]]
                    keep[mine] = np.isin(h[mine], heads[at + i].values.to_numpy().view(np.uint64))
                text, first, last = text[keep], first[keep], last[keep]
                yield pa.RecordBatch.from_arrays([
                    pa.array([keys[at + t] for t in text], pa.int64()),
                    pa.array([ids[at + t] for t in text], pa.int64()),
                    pa.array(((first - sizes[text]) << 32) + last + 1 - sizes[text], pa.int64()),
                    pa.array([blake2b(data[a:z], digest_size=16).digest() for a, z in zip(first, last)], pa.binary())],
                    names=["key", "doc_id", "span", "digest"])

    return (candidates.select("key", F.col("doc_id").cast("long"), "text", "heads")
            .mapInArrow(pick, "key long, doc_id long, span long, digest binary"))


@F.arrow_udf(StringType())
def _without(text: pa.Array, gone: pa.Array) -> pa.Array:
    """Texts with the listed spans cut out; NULL where there is no text."""
    out = []
    for whole, spans in zip(text, gone):
        if not whole.is_valid:
            out.append(None)
            continue
        data, kept, at = whole.as_py().encode("utf-8", "surrogatepass"), [], 0
        for span in sorted(spans.as_py()):
            kept.append(data[at:max(at, span >> 32)])
            at = max(at, span & 0xFFFFFFFF)
        out.append(b"".join([*kept, data[at:]]).decode("utf-8", "surrogatepass"))
    return pa.array(out, pa.string())


def _join_groups(rows: DataFrame, groups: DataFrame, on: str) -> DataFrame:
    """Inner join of stored rows with ``groups``: one row per value, n its rows.

    Values that hold over a thousandth of all rows, of which there are fewer
    than a thousand, are broadcast, so no task gets all rows of a common one.
    """
    common = F.col("n") > rows.count() / 1000
    frequent = F.broadcast(groups.where(common))
    return (rows.join(frequent, on)
            .unionByName(rows.join(frequent, on, "left_anti").join(groups.where(~common), on)))


def repeated_runs(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """(key, span): runs of lines to remove. ``docs`` has key, doc_id, text."""
    spark = docs.sparkSession
    path = new_run_dir(spark, "lines")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    heads = stored(_chunk_heads(docs, min_words), "heads")
    repeated = stored(heads.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "repeated")
    seeds = _join_groups(heads, repeated, "hash").groupBy("key").agg(F.collect_set("hash").alias("heads"))
    runs = stored(_runs_around(docs.dropDuplicates(["key"]).join(seeds, "key"), min_words), "runs")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "key", "span")
    first = stored(runs.groupBy("digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"), "first")
    return _join_groups(runs, first, "digest").where(place != F.col("first")).select("key", "span")


def remove_repeated_lines(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; needs doc_id and text."""
    key = F.xxhash64("doc_id", "text").alias("key")
    gone = (repeated_runs(docs.select(key, "doc_id", "text"), min_words)
            .groupBy("key").agg(F.collect_set("span").alias("gone")))
    path = new_run_dir(docs.sparkSession, "lines")
    gone.write.parquet(path)
    cut, text = F.col("gone").isNotNull(), F.col("row.text")
    text = F.when(cut, _without(F.when(cut, text), F.col("gone"))).otherwise(text)
    # The documents travel as one column, so no name of theirs can clash.
    return (docs.select(key, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
            .join(docs.sparkSession.read.parquet(path), "key", "left").withColumn("text", text)
            .select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns]))
