"""Score texts with context-tree weighting over bytes.

Texts are scored as their words (A-Z lower-cased), one space between words and
a line feed at the end. Every byte is eight binary decisions. For each
decision the model mixes Krichevsky-Trofimov estimates of all context depths,
from none to ``DEPTH`` previous bytes, with the context tree's own weights.

Training counts cover every context of every training text. Each block of
documents asks for the distinct contexts and words that it holds, and gets
their predictions back, so no task and no broadcast holds the whole model. A
context that only held-out texts have is asked for with count zero.

Beside the model's score stands that of a word model with add-one smoothing.

Defined results: NULL counts as empty, which scores its end alone; repeated
rows each count and are each scored; rows without doc_id are training rows; an
empty table gives no rows. Only doc_id and text are read, twice, so the input
must be a stored table, whose partitions are alike each time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from starflow.llm.words import _LOWER, _SPACE, joined, mixed, run_hashes
from starflow.session import new_run_dir

DEPTH = 5
#: Groups of contexts that tasks take one at a time.
SHARDS = 512
END = np.uint64(1)
SCORED = ("doc_id long, held_out boolean, n_tokens long, n_known long, known_log double, score double")
ASKED = "block int, kind int, key long, n long"


def normal_form(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(first text, bytes, their ends per text, word hashes, word ends per text)."""
    for first, data, sizes in joined(texts):
        b = np.frombuffer((data + b"\n").translate(_LOWER), np.uint8).copy()
        inside = np.concatenate(([False], ~_SPACE[b], [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        start, end = edges[::2], edges[1::2]
        words = run_hashes(b, start, end)
        count = np.searchsorted(start, sizes[1:])
        keep = inside[1:-1]
        b[end], keep[end] = 32, True
        some = np.diff(count, prepend=0) > 0
        b[end[count[some] - 1]] = 10
        empty = sizes[1:][~some] - 1
        b[empty], keep[empty] = 10, True
        out = b[keep]
        yield first, out, np.flatnonzero(out == 10) + 1, words, count


def context_keys(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Nearest previous byte first, then farther ones, then the byte itself.
    Before a text's start stand line feeds."""
    starts = np.concatenate(([0], ends[:-1]))
    key = np.zeros(len(data), np.uint64)
    for d in range(1, DEPTH + 1):
        before = np.full(len(data), 10, np.uint64)
        before[d:] = data[:-d]
        for i in range(d):
            at = starts + i
            before[at[at < ends]] = 10
        key = (key << np.uint64(8)) | before
    return (key << np.uint64(8)) | data


def _tally(keys: list[np.ndarray], weights: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    k, n = np.concatenate(keys), np.concatenate(weights)
    order = np.argsort(k)
    k, n = k[order], n[order]
    first = np.flatnonzero(np.concatenate((np.ones(min(len(k), 1), bool), k[1:] != k[:-1])))
    return k[first], np.add.reduceat(n, first) if len(first) else n


def _tally_contexts(keys: np.ndarray, train: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same for contexts, of which each counts 0 or 1. They leave room for
    that bit in their key, and plain values sort much faster than places."""
    both = np.sort((keys << np.uint64(1)) | train.astype(np.uint64))
    k = both >> np.uint64(1)
    first = np.flatnonzero(np.concatenate((np.ones(min(len(k), 1), bool), k[1:] != k[:-1])))
    return k[first], np.add.reduceat((both & np.uint64(1)).astype(np.int64), first)


def _asked(docs: DataFrame, words: bool) -> DataFrame:
    """Distinct keys of each block with their training counts."""
    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, size, block = [], [], 0, 0
        for batch in batches:
            if not len(batch):
                continue
            block, held = batch[0][0].as_py(), batch[1].to_numpy(zero_copy_only=False)
            for first, data, ends, hashes, count in normal_form(batch[2].to_pylist()):
                train = (~held[first:first + len(ends)]).astype(np.int64)
                if words:
                    k = np.concatenate((hashes, np.full(len(ends), END)))
                    k, n = _tally([k], [np.concatenate((np.repeat(train, np.diff(count, prepend=0)), train))])
                else:
                    k, n = _tally_contexts(context_keys(data, ends), np.repeat(train, np.diff(ends, prepend=0)))
                keys.append(k)
                counts.append(n)
                size += len(k)
                if size > 1_500_000:
                    k, n = _tally(keys, counts)
                    keys, counts, size = [k], [n], 0
        if keys:
            k, n = _tally(keys, counts)
            for at in range(0, len(k), 200_000):
                part = k[at:at + 200_000].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(part), block, np.int32)), pa.array(np.full(len(part), int(not words), np.int32)),
                     pa.array(part), pa.array(n[at:at + 200_000])], names=["block", "kind", "key", "n"])

    return docs.select("block", "held_out", "text").mapInArrow(ask, ASKED)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """ln(gamma(x)) for x > 0, by Stirling's series eight steps further up."""
    shift = np.zeros_like(x)
    for i in range(8):
        shift += np.log(x + i)
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - shift


def _log_kt(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """ln of the Krichevsky-Trofimov probability of a zeros and b ones."""
    return _log_gamma(a + 0.5) + _log_gamma(b + 0.5) - _log_gamma(a + b + 1.0) - np.log(np.pi)


def tree_predictions(key: np.ndarray, n: np.ndarray, depth: int = DEPTH,
                     top: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For contexts whose nearest ``top`` bytes no other call has: each bit's
    probability (one row per key, mixed over depths ``top`` to ``depth``), and the
    nodes (context * 256 + node) and ln(weighted probability) of depth ``top``."""
    x, weight = (key & np.uint64(255)).astype(np.int64), n.astype(float)
    probability, nodes, totals = np.empty((len(key), 8)), [], []
    for step in range(8):  # the eight decisions of a byte never share a node
        node, bit = (1 << step) | (x >> (8 - step)), (x >> (7 - step)) & 1
        mix = below = None
        for d in range(depth, top - 1, -1):
            context = (key >> np.uint64(8 * (depth - d) + 8)).astype(np.int64)
            ids, one, of = np.unique(context * 256 + node, return_index=True, return_inverse=True)
            ones = np.bincount(of, weight * bit, minlength=len(ids))
            zeros = np.bincount(of, weight, minlength=len(ids)) - ones
            own = _log_kt(zeros, ones)
            kt = (np.where(bit == 1, ones[of], zeros[of]) + 0.5) / (zeros[of] + ones[of] + 1)
            if mix is None:
                total, mix = own, kt
            else:
                children = np.bincount(of[below[0]], below[1], minlength=len(ids))
                total = np.logaddexp(own, children) - np.log(2)
                trust = np.exp(own - np.log(2) - total)[of]
                mix = trust * kt + (1 - trust) * mix
            below = (one, total)
        probability[:, step] = mix
        nodes.append(ids)
        totals.append(total)
    return probability, np.concatenate(nodes), np.concatenate(totals)


def _predictions(grams: DataFrame) -> DataFrame:
    """(key, value): log10 probability of the byte in its context.

    Contexts are dealt out by their two nearest bytes. The depths above, at most
    256 contexts of 255 nodes, are summed up and sent back to all tasks.
    """
    nearest = 8 * DEPTH
    sharded = grams.withColumn("shard", F.pmod(F.xxhash64(F.shiftright("key", nearest - 8)), F.lit(SHARDS)))

    def weigh(shard: pd.DataFrame) -> pd.DataFrame:
        _, node, total = tree_predictions(shard["key"].to_numpy(np.uint64), shard["n"].to_numpy(), top=2)
        return pd.DataFrame({"context": node >> 16, "node": node & 255, "total": total})

    bits = np.zeros((256, 256, 2))
    pairs = (grams.groupBy(F.shiftright("key", nearest).alias("context"), (F.col("key") % 256).alias("x"))
             .agg(F.sum("n").alias("n")).toPandas())  # 65,536 pairs of bytes at most
    x = pairs["x"].to_numpy()
    for step in range(8):
        np.add.at(bits, (pairs["context"].to_numpy(), (1 << step) | (x >> (8 - step)), (x >> (7 - step)) & 1), pairs["n"].to_numpy())
    children = np.zeros((256, 256))
    below = (sharded.groupBy("shard").applyInPandas(weigh, "context long, node long, total double")
             .groupBy("context", "node").agg(F.sum("total").alias("total")).toPandas())
    children[below["context"].to_numpy(), below["node"].to_numpy()] = below["total"].to_numpy()

    def level(bits: np.ndarray, children: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        own = _log_kt(bits[..., 0], bits[..., 1])
        both = np.logaddexp(own, children)
        return np.exp(own - both), (bits + 0.5) / (bits.sum(-1, keepdims=True) + 1), both - np.log(2)

    trust1, kt1, total = level(bits, children)
    trust0, kt0, _ = level(bits.sum(0), total.sum(0))

    def predict(shard: pd.DataFrame) -> pd.DataFrame:
        key = shard["key"].to_numpy(np.uint64)
        mix, _, _ = tree_predictions(key, shard["n"].to_numpy(), top=2)
        x, context, value = (key & np.uint64(255)).astype(np.int64), (key >> np.uint64(nearest)).astype(np.int64), 0.0
        for step in range(8):
            node, bit = (1 << step) | (x >> (8 - step)), (x >> (7 - step)) & 1
            p = trust1[context, node] * kt1[context, node, bit] + (1 - trust1[context, node]) * mix[:, step]
            value = value + np.log10(trust0[node] * kt0[node, bit] + (1 - trust0[node]) * p)
        return pd.DataFrame({"key": shard["key"], "value": value})

    return sharded.groupBy("shard").applyInPandas(predict, "key long, value double")


def _score(docs: pa.Table, answers: pa.Table) -> pa.Table:
    """Sums of one block's answers over its texts."""
    kind, key = answers["kind"].to_numpy(), answers["key"].to_numpy().view(np.uint64)
    value = answers["value"].to_numpy()
    tables = []
    for k in (0, 1):
        order = np.flatnonzero(kind == k)
        order = order[np.argsort(key[order])]
        tables.append((key[order], value[order]))

    def find(table: int, asked: np.ndarray) -> np.ndarray:
        keys, values = tables[table]
        order = np.argsort(asked)  # ascending lookups stay in the CPU's cache
        asked, found = asked[order], np.empty(len(asked))
        at = np.searchsorted(keys, asked)
        if len(asked) and (at[-1] == len(keys) or (keys[at] != asked).any()):
            raise RuntimeError("the input's partitions changed between two reads; store it as a table first")
        found[order] = values[at]
        return found

    columns = [[], [], [], []]
    pieces = (p for batch in docs.to_batches(max_chunksize=1000) for p in normal_form(batch["text"].to_pylist()))
    for _, data, ends, words, count in pieces:
        total = np.concatenate(([0.0], np.cumsum(find(1, context_keys(data, ends)))))
        seen = find(0, words)
        known = np.concatenate(([0], np.cumsum(seen > 0)))
        logs = np.concatenate(([0.0], np.cumsum(np.log10(seen + 1))))
        end = find(0, np.array([END]))[0]
        before, start = np.concatenate(([0], count[:-1])), np.concatenate(([0], ends[:-1]))
        for column, values in zip(columns, (count - before + 1, known[count] - known[before] + int(end > 0),
                                            logs[count] - logs[before] + np.log10(end + 1), total[ends] - total[start])):
            column.append(values)
    out = [np.concatenate(c) for c in columns]
    return pa.table([docs["doc_id"], docs["held_out"], *map(pa.array, out)],
                    names=["doc_id", "held_out", "n_tokens", "n_known", "known_log", "score"])


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    The model learns from rows where ``held_out`` is not true. Scores are
    log10 probabilities of whole texts.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "bytes")
    rows = docs.select(F.spark_partition_id().alias("block"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")

    _asked(rows, words=False).write.parquet(f"{path}/contexts")
    contexts = spark.read.parquet(f"{path}/contexts")
    values = _predictions(contexts.groupBy("key").agg(F.sum("n").alias("n")))
    contexts = contexts.select("block", "kind", "key").join(values, "key").select("block", "kind", "key", "value")

    same = Window.partitionBy("key")
    totals = Observation()
    (_asked(rows, words=True)
     .select("block", "kind", "key", "n", F.sum("n").over(same).alias("count"),
             F.row_number().over(same.orderBy("block")).alias("place"))
     .observe(totals, F.sum("n").alias("tokens"),
              F.sum(F.when((F.col("place") == 1) & (F.col("count") > 0), 1).otherwise(0)).alias("distinct"))
     .select("block", "kind", "key", F.col("count").cast("double").alias("value"))
     .write.parquet(f"{path}/words"))
    tokens, distinct = (totals.get[k] or 0 for k in ("tokens", "distinct"))

    answers = spark.read.parquet(f"{path}/words").unionByName(contexts)
    scored = rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_score, SCORED)
    base = F.col("known_log") - F.col("n_tokens") * float(np.log10(tokens + distinct + 1))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         base.alias("base_score"), "score")
