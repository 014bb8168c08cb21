"""Join documents whose word-shingle sets are similar by Jaccard.

1. Shingle occurrences of all texts are counted in a table of fixed size. The
   counts order shingles from rare to common; any order is right, this one
   keeps common passages out of prefixes.
2. A document's prefix is its rarest shingles, as many as must hold one shared
   with any similar document. Documents with equal sets count as one, and
   those with equal prefix and size form a group.
3. Groups that share a prefix shingle meet. Their members are compared by
   parity sketches: the bits in which two sketches differ never exceed the
   shingles in which the sets differ, so no similar pair is lost. Of the pairs
   that pass, each bucket sends only a shortest spanning forest, which keeps a
   group of thousands of near copies from making millions of pairs.
4. The forest's pairs are verified on their texts. Where one fails, all pairs
   of that bucket that still join different components are verified too.

The bucket of a shingle that very many members share is split into blocks that
meet two by two. Every written table lies in the shared folder.

Defined results: NULL and empty texts have no shingles and link with nothing;
a text shorter than k words is one shingle; rows without doc_id are returned
alone, without a component; rows that repeat a doc_id are linked through it;
an empty table gives no rows. Only doc_id and text are read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.llm.words import mixed, shingles, text_words
from starflow.operators.graph import connected_components
from starflow.session import new_run_dir

COUNTERS, PARTS = 1 << 20, 64
BUCKET = 1024
SIGNATURE = "doc_id long, n long, same long, grp long, prefix array<long>, width int, sketch binary"
FOUND = "bucket long, a long, b long"


def _common_counts(docs: DataFrame, k: int) -> np.ndarray:
    """Shingle occurrences by hash, over all documents."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            held, size = [], 0
            for _, w in text_words(batch[0].to_pylist()):
                held.append(shingles(w, k) >> np.uint64(44))
                size += len(held[-1])
                if size > 1_000_000:
                    total += np.bincount(np.concatenate(held).astype(np.int64), minlength=COUNTERS)
                    held, size = [], 0
            if held:
                total += np.bincount(np.concatenate(held).astype(np.int64), minlength=COUNTERS)
        yield _parts(dict(enumerate(total.reshape(PARTS, -1))))

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch[0].to_pylist(), batch[1]):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        yield _parts(sums)

    def _parts(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(parts), pa.int32()), pa.array([p.tobytes() for p in parts.values()], pa.binary())],
            names=["part", "counts"])

    schema = "part int, counts binary"
    out = np.zeros((PARTS, COUNTERS // PARTS), np.int64)
    summed = docs.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema)
    for part, counts in summed.collect():  # 8 MB, whatever the number of documents
        out[part] = np.frombuffer(counts, np.int64)
    return out.ravel()


def _sketch(hashes: np.ndarray) -> np.ndarray:
    """Parity of the number of hashes in each of at least len / 2 cells."""
    bits = 512
    while bits * 2 < len(hashes):
        bits *= 2
    return np.packbits(np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1 == 1)


def _signatures(docs: DataFrame, k: int, percent: int, counts: np.ndarray) -> DataFrame:
    rank = docs.sparkSession.sparkContext.broadcast(counts)

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = rank.value
        for batch in batches:
            ids, rows = batch[0].to_pylist(), []
            for i, w in text_words(batch[1].to_pylist()):
                h = np.unique(shingles(w, k))
                n = len(h)
                if not n:
                    rows.append((ids[i], 0, None, None, None, None, None))
                    continue
                size = n - -(-percent * n // 100) + 1
                prefix = h[np.argsort(common[(h >> np.uint64(44)).astype(np.int64)], kind="stable")[:size]]
                m = mixed(h)
                same = m.sum(dtype=np.uint64).view(np.int64).item()
                grp = mixed(mixed(prefix).sum(dtype=np.uint64, keepdims=True) + np.uint64(n)).view(np.int64).item()
                sketch = _sketch(m)
                rows.append((ids[i], n, same, grp, prefix.view(np.int64), len(sketch), sketch.tobytes()))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                             names=["doc_id", "n", "same", "grp", "prefix", "width", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), "text").where("true").mapInArrow(sign, SIGNATURE)


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Edges of a minimum spanning forest; edges come in ascending length."""
    label, edge, chosen = np.arange(n), np.arange(len(a)), []
    while True:
        la, lb = label[a[edge]], label[b[edge]]
        live = la != lb
        edge, la, lb = edge[live], la[live], lb[live]
        if not len(edge):
            return np.unique(np.concatenate(chosen)) if chosen else edge
        first = np.full(n, len(a))
        np.minimum.at(first, la, edge)
        np.minimum.at(first, lb, edge)
        pick = np.unique(first[first < len(a)])
        chosen.append(pick)
        x, y, root = label[a[pick]], label[b[pick]], np.arange(n)
        while True:
            old = root.copy()
            np.minimum.at(root, x, old[y])
            np.minimum.at(root, y, old[x])
            root = root[root]
            if (root == old).all():
                break
        label = root[label]


def _close_pairs(sketch: np.ndarray, n: np.ndarray, key: np.ndarray, must: np.ndarray,
                 percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(i, j, difference) of rows with equal keys that may be similar. Rows are
    sorted by key; a pair needs a row marked ``must``."""
    out, i, d = [], np.arange(len(key)), 0
    while True:
        d += 1
        i = i[i + d < len(key)]
        i = i[key[i] == key[i + d]]
        if not len(i):
            break
        small, large = np.minimum(n[i], n[i + d]), np.maximum(n[i], n[i + d])
        p = i[(100 * small >= percent * large) & (must[i] | must[i + d])]
        if len(p):
            apart = np.bitwise_count(sketch[p] ^ sketch[p + d]).sum(1, dtype=np.int64)
            ok = (100 + percent) * apart <= (100 - percent) * (n[p] + n[p + d])
            out.append((p[ok], p[ok] + d, apart[ok]))
    if not out:
        return i, i, i
    return tuple(np.concatenate(c) for c in zip(*out))


def _in_blocks(tokens: DataFrame, members: DataFrame) -> DataFrame:
    """The members of all groups that meet, under a key for each two blocks.

    ``tokens`` has grp and bucket, ``members`` grp, doc and what is compared.
    """
    sizes = members.groupBy("grp").agg(F.count(F.lit(1)).alias("size"))
    shared = (tokens.join(sizes, "grp").groupBy("bucket")
              .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("groups")).where("groups > 1").drop("groups"))
    inner = sizes.where("size > 1")
    met = tokens.join(shared, "bucket").unionByName(inner.withColumn("bucket", F.col("grp")))
    # Two blocks of a large bucket meet under one key; a small bucket is one block.
    blocks = F.ceil(F.col("size") / BUCKET).cast("int")
    block = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (met.withColumn("blocks", blocks).join(members, "grp")
            .withColumn("block", block).withColumn("other", other)
            .withColumn("key", F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")))
            .drop("size", "blocks", "block", "other", "grp"))


def _bucket_pairs(buckets: DataFrame, percent: int, forest: bool) -> DataFrame:
    """Candidate pairs of each bucket: a spanning forest, or all between
    different components."""
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]).combine_chunks() if rest is not None else table
            key = table["key"].to_numpy()
            cut = int(np.searchsorted(key == key[-1], True))
            rest = table.slice(cut)  # the last bucket may go on in the next batch
            if cut:
                yield from pairs(table.slice(0, cut))
        if rest is not None and len(rest):
            yield from pairs(rest)

    def pairs(t: pa.Table) -> Iterator[pa.RecordBatch]:
        key, bucket, doc, n, width, part = (t[c].to_numpy() for c in ("key", "bucket", "doc", "n", "width", "comp"))
        flat = t["sketch"].combine_chunks()
        data = np.frombuffer(flat.buffers()[2], np.uint8)
        at = np.frombuffer(flat.buffers()[1], np.int32)[flat.offset:flat.offset + len(flat)]
        found = []
        for w in np.unique(width):
            rows = np.flatnonzero((width == w) | (width == 2 * w))
            sketch = data[at[rows][:, None] + np.arange(w)]
            long = np.flatnonzero(width[rows] == 2 * w)
            sketch[long] ^= data[at[rows[long]][:, None] + w + np.arange(w)]
            i, j, apart = _close_pairs(sketch.view(np.uint64), n[rows], key[rows], width[rows] == w, percent)
            found.append((rows[i], rows[j], apart))
        i, j, apart = (np.concatenate(c) for c in zip(*found))
        keep = part[i] != part[j]
        i, j, apart = i[keep], j[keep], apart[keep]
        if forest and len(i):
            order = np.argsort(apart, kind="stable")
            pick = _forest(i[order], j[order], len(key))
            i, j = i[order][pick], j[order][pick]
        if len(i):
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket[i]), pa.array(np.minimum(doc[i], doc[j])), pa.array(np.maximum(doc[i], doc[j]))],
                names=["bucket", "a", "b"])

    return (buckets.select("key", "bucket", "doc", "n", "width", "comp", "sketch")
            .repartition("key").sortWithinPartitions("key").mapInArrow(compare, FOUND))


def _verified(pairs: DataFrame, docs: DataFrame, k: int, percent: int) -> DataFrame:
    """(a, b, similar) for each pair, from the texts."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [text_words(batch[c].to_pylist()) for c in (2, 3)]
            ok = []
            for (_, x), (_, y) in zip(*sides):
                x, y = np.unique(shingles(x, k)), np.unique(shingles(y, k))
                both = len(np.intersect1d(x, y, assume_unique=True))
                ok.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch[0], batch[1], pa.array(ok)], names=["a", "b", "similar"])

    return (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("x")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(verify, "a long, b long, similar boolean"))


def _components(links: DataFrame) -> DataFrame:
    return connected_components(links.select(F.col("a").alias("member"), F.col("a").alias("key"))
                                .union(links.select("b", "a")))


def similar_documents(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs``.

    Documents link when 100 * common shingles >= percent * all shingles of
    both; component_id is the smallest doc_id that links reach.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "similar")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    signed = stored(_signatures(docs, k, percent, _common_counts(docs, k)), "signed")
    full = signed.where("n > 0 AND doc_id IS NOT NULL")
    firsts = full.groupBy("same", "n").agg(F.min("doc_id").alias("doc"))
    members = (full.join(firsts.select(F.col("doc").alias("doc_id"), "same"), ["doc_id", "same"], "left_semi")
               .select(F.col("doc_id").alias("doc"), "n", "grp", "width", "sketch"))

    groups = full.groupBy("grp").agg(F.min("doc_id").alias("doc_id"))
    tokens = (full.join(groups, ["grp", "doc_id"], "left_semi")
              .select("grp", F.explode("prefix").alias("bucket")))
    buckets = stored(_in_blocks(tokens, members), "buckets")

    found = stored(_bucket_pairs(buckets.withColumn("comp", F.col("doc")), percent, forest=True), "found")
    checked = stored(_verified(found.select("a", "b").distinct(), docs, k, percent), "checked")
    links = checked.where("similar").select("a", "b")
    doubtful = (found.join(checked.where("NOT similar"), ["a", "b"], "left_semi").select("bucket").distinct())
    # A repeated doc_id with different texts links the groups of all of them.
    sets = full.join(firsts, ["same", "n"]).select("doc_id", "doc")
    several = sets.groupBy("doc_id").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).where("a < b")
    bridges = sets.join(several, "doc_id").where("doc > a").select("a", F.col("doc").alias("b"))
    comps = _components(links.union(bridges))
    again = (buckets.join(doubtful, "bucket", "left_semi")
             .join(comps.withColumnRenamed("member", "doc"), "doc", "left")
             .withColumn("comp", F.coalesce("component", "doc")).drop("component"))
    more = _bucket_pairs(again, percent, forest=False).select("a", "b").distinct()
    more = more.join(checked, ["a", "b"], "left_anti")
    late = stored(_verified(more, docs, k, percent).where("similar").select("a", "b"), "late")
    if late.limit(1).count():
        comps = _components(links.union(late).union(bridges))
    first = sets.groupBy("doc_id").agg(F.min("doc").alias("doc"))
    comps = first.join(comps.withColumnRenamed("member", "doc"), "doc", "left").select(
        "doc_id", F.coalesce("component", "doc").alias("component"))
    return (signed.select("doc_id", F.col("n").alias("n_shingles")).join(comps, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
