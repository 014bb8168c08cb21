"""Judge documents by the perplexity of a language model of trusted text.

The model is an interpolated modified Kneser-Ney n-gram model over bytes,
trained on documents labelled as good. Counts of each order, sharded by
n-gram, are joined with the totals of their contexts and with the next lower
order, which gives every known n-gram its final probability.

Perplexity is the mean cost of a byte in bits. Documents of a language are
rejected above a high quantile of trusted texts that the model has not seen,
widened by ``slack``, because short texts vary more than the quantile shows.

All trusted documents train the model, and all of them set the limits: a hash
of the id deals them into two halves, and each half is measured by a model of
the other one. A model is broadcast: it holds each distinct n-gram once, so it
grows far slower than the text.

Defined results: NULL and empty texts cost nothing and are kept; a language
without trusted texts uses the limit of all languages; a repeated doc_id is
judged row by row; without trusted texts in both halves everything is kept;
other columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from starflow.llm.words import joined
from starflow.session import new_run_dir

ORDER = 5
BITMAP_BITS = 32768  # that Spark's bitmap functions put into one bitmap
#: Texts judged at once; the arrays made for them take about a hundred times as much.
JUDGED_ROWS = 64
ADDED = ("bits_per_byte", "limit", "accepted")


def _keys(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The last ORDER bytes at each place; line feeds stand before a text."""
    key, starts = data.astype(np.uint64), np.concatenate(([0], ends[:-1]))
    for d in range(1, ORDER):
        before = np.full(len(data), 10, np.uint64)
        before[d:] = data[:-d]
        for i in range(d):
            at = starts + i
            before[at[at < ends]] = 10
        key |= before << np.uint64(8 * d)
    return key


def _texts(texts: pa.Array, rows: int = 1000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, end of each text) for some texts at a time; a text ends with a line feed."""
    for at in range(0, len(texts), rows):
        for _, data, sizes in joined(texts.slice(at, rows).to_pylist()):
            yield np.frombuffer(data + b"\n", np.uint8), sizes[1:]


def _ngram_counts(texts: DataFrame) -> DataFrame:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, ends in _texts(batch[0]):
                key, n = np.unique(_keys(data, ends), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], names=["key", "n"])

    return texts.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def train(texts: DataFrame) -> list[dict[str, np.ndarray]]:
    """Per order, from 1 up: keys with log2 probabilities, and contexts with
    the log2 weight that an unknown byte hands down to the lower order."""
    spark = texts.sparkSession
    path = new_run_dir(spark, "ngrams")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    def suffix(k: int) -> Column:
        return F.col("key").bitwiseAND(F.lit((1 << 8 * k) - 1).cast("long"))

    whole = stored(_ngram_counts(texts), "whole")
    shorter = F.array(*[F.struct(F.lit(k).alias("k"), suffix(k).alias("key"), suffix(k + 1).alias("longer"))
                        for k in range(1, ORDER)])
    lower = (whole.select(F.inline(shorter)).distinct()  # lower orders count distinct bytes to the left
             .groupBy("k", "key").agg(F.count(F.lit(1)).alias("n")))
    counts = stored(lower.unionByName(whole.withColumn("k", F.lit(ORDER))), "counts")

    cuts = []
    for k, t1, t2, t3, t4 in counts.groupBy("k").agg(*[F.count_if(F.col("n") == i) for i in (1, 2, 3, 4)]).collect():
        y = t1 / max(t1 + 2 * t2, 1)
        one, two, more = (min(max(i - (i + 1) * y * b / a, 0.1), i - 0.1) if a else 0.5 * i
                          for i, a, b in ((1, t1, t2), (2, t2, t3), (3, t3, t4)))
        cuts.append(F.when(F.col("k") == k, F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)))
    counts = counts.withColumns({"cut": F.coalesce(*cuts), "context": F.shiftright("key", 8)})
    totals = stored(counts.groupBy("k", "context").agg(F.sum("n").alias("total"), F.sum("cut").alias("spare")), "totals")
    weight = (F.col("spare") / F.col("total")).alias("w")
    shares = stored(counts.join(totals, ["k", "context"])
                    .select("k", "key", ((F.col("n") - F.col("cut")) / F.col("total")).alias("own"), weight), "shares")

    below = None
    for k in range(1, ORDER + 1):
        rows = shares.where(F.col("k") == k)
        if below is None:
            rows = rows.withColumn("below", F.lit(1 / 256))
        else:
            rows = rows.withColumn("suffix", suffix(k - 1)).join(below.toDF("suffix", "below"), "suffix")
        below = stored(rows.select("key", (F.col("own") + F.col("w") * F.col("below")).alias("p")), f"orders/k={k}")

    # One row per distinct n-gram or context, however long the texts are.
    known = spark.read.schema("key long, p double, k int").parquet(f"{path}/orders").orderBy("k", "key").toArrow()
    spare = totals.select("k", "context", weight).orderBy("k", "context").toArrow()
    model = []
    for k in range(1, ORDER + 1):
        p, w = (t.filter(pc.equal(t["k"], k)) for t in (known, spare))
        model.append({"key": p["key"].to_numpy(), "p": np.log2(p["p"].to_numpy()),
                      "context": w["context"].to_numpy(), "w": np.log2(w["w"].to_numpy())})
    return model


def _find(keys: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    return at, keys[at] == asked


def byte_costs(model: list[dict[str, np.ndarray]], key: np.ndarray) -> np.ndarray:
    """Bits that each byte costs, given the bytes before it."""
    cost, open_ = np.zeros(len(key)), np.arange(len(key))
    for k in range(ORDER, 0, -1):
        table, part = model[k - 1], key[open_].view(np.int64) & ((1 << 8 * k) - 1)
        at, hit = _find(table["key"], part)
        cost[open_[hit]] -= table["p"][at[hit]]
        open_, part = open_[~hit], part[~hit]
        at, hit = _find(table["context"], part >> 8)
        cost[open_[hit]] -= table["w"][at[hit]]
    cost[open_] += 8
    return cost


def perplexity(docs: DataFrame, model: list[dict[str, np.ndarray]]) -> DataFrame:
    """``docs`` with bits_per_byte. Only texts go to Python, and only costs come back."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(DoubleType())
    def bits_per_byte(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            costs = [np.zeros(0)]
            for data, ends in _texts(batch, JUDGED_ROWS):
                total = np.concatenate(([0.0], np.cumsum(byte_costs(sent.value, _keys(data, ends)))))
                start = np.concatenate(([0], ends[:-1]))
                costs.append(np.where(ends - start > 1, (total[ends] - total[start]) / (ends - start), 0.0))
            yield pa.array(np.concatenate(costs))

    return docs.drop(*ADDED).withColumn("bits_per_byte", bits_per_byte("text"))


def trusted_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Id, language and text of all trusted documents, with a draw from 0 to 1.

    Both sides grow with the input, so they are merged. A bitmap of id hashes,
    two bytes per trusted id, first drops nearly all other texts.
    """
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    ids = F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id")
    trusted = labels.where("quality = 1").select(ids).distinct()
    place = F.pmod(F.xxhash64("doc_id"), F.lit(16 * trusted.count() + 1))
    at = {"_block": F.floor(place / BITMAP_BITS), "_bit": place % BITMAP_BITS}
    bitmaps = trusted.withColumns(at).groupBy("_block").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    is_set = F.expr("getbit(CAST(conv(hex(substring(_bits, CAST(_bit DIV 8 AS INT) + 1, 1)), 16, 10) AS BIGINT), "
                    "CAST(_bit % 8 AS INT))") == 1
    likely = (docs.select("doc_id", "lang", "text").withColumns(at).join(F.broadcast(bitmaps), "_block")
              .where(is_set).drop("_block", "_bit", "_bits"))
    return likely.join(trusted.withColumn("_draw", draw).hint("merge"), "doc_id")


def judge_documents(docs: DataFrame, labels: DataFrame, quantile: float = 0.99, slack: float = 1.25) -> DataFrame:
    """``docs`` with bits_per_byte, its language's limit, and accepted.

    ``labels`` has doc_id and quality (1: trusted).
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "trusted")
    trusted_texts(docs, labels).write.parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")
    halves = [texts.where("_draw < 0.5"), texts.where("_draw >= 0.5")]
    if not all(half.limit(1).count() for half in halves):
        return docs.drop(*ADDED).withColumns({"bits_per_byte": F.lit(None).cast("double"),
                                              "limit": F.lit(None).cast("double"), "accepted": F.lit(True)})
    with ThreadPoolExecutor(3) as pool:  # training is many small jobs
        first, second, model = pool.map(train, [*halves, texts])
    unseen = perplexity(halves[0], second).unionByName(perplexity(halves[1], first))
    unseen.select("lang", "bits_per_byte").write.parquet(f"{path}/unseen")
    unseen = spark.read.parquet(f"{path}/unseen")
    high = lambda: F.percentile("bits_per_byte", quantile) * slack
    unseen.groupBy("lang").agg(high().alias("limit")).write.parquet(f"{path}/limits")
    limits = spark.read.parquet(f"{path}/limits")
    overall = unseen.agg(high()).first()[0]
    scored = perplexity(docs, model)
    scored = (scored.join(limits, scored["lang"].eqNullSafe(limits["lang"]), "left")
              .select(scored["*"], limits["limit"]))
    limit = F.coalesce("limit", F.lit(overall), F.lit(float("inf")))
    return scored.withColumn("limit", limit).withColumn("accepted", F.col("bits_per_byte") <= F.col("limit"))
