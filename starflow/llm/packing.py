"""Pack tokenized documents into fixed windows with little padding.

1. ``token_pieces`` turns each text into token ids plus one end id and cuts it
   into whole windows and a rest.
2. ``pack_pieces`` counts pieces by length in units of 1/256 window. On this
   histogram, whose size never grows, it enumerates every set of up to three
   lengths that fills a window, solves how often to use each by non-negative
   least squares, rounds, and packs what is left greedily.
3. Every piece gets its rank among pieces of its length class, and with it its
   place in the plan. Ranks are counted in hashed blocks and then shifted, so a
   length that very many pieces share is ranked by many tasks.

Defined results: a NULL text counts as empty and gives one piece holding the
end id; repeated rows are packed as often as they occur; an empty table gives
no pieces. ``token_pieces`` reads only doc_id and text.
"""

from __future__ import annotations

import hashlib
import json
import string
import unicodedata
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starflow.session import new_run_dir

#: Ends a document in the packed token stream.
END_ID = 2
CLASSES = 256
ROWS_PER_BLOCK = 20_000
PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


class WordTokens(dict):
    """Token ids (little-endian uint32) by space-separated part of a text.

    For a tokenizer that drops white space and never joins tokens across it,
    a text's ids are those of its parts. Plain words go to the tokenizer's
    model directly, in the form its normalizer would give them.
    """

    LIMIT = 600_000
    #: Marks after a word are tokens of their own; an apostrophe may belong to the word.
    MARKS = string.punctuation.replace("'", "")

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.full = Tokenizer.from_str(tokenizer_json)
        self.model = self.full.model
        self.model._resize_cache(0)
        spec = json.loads(tokenizer_json)
        self.lowers = "Lowercase" in json.dumps(spec["normalizer"])
        self.bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.shown: dict[int, str] = {}
        self[""] = b""

    def __missing__(self, part: str) -> bytes:
        if part.isalpha():
            ids = self._word(part)
        else:
            word = part.rstrip(self.MARKS)
            ids = self[word] + self[part[len(word):]] if word.isalpha() else self._encode(part)
        self[part] = ids
        return ids

    def _encode(self, text: str) -> bytes:
        return array("I", self.full.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, word: str) -> bytes:
        low = word.lower()
        if word.isascii() and self.lowers:
            return array("I", [t.id for t in self.model.tokenize(low)]).tobytes()
        if not self.lowers or "Σ" in word or not low.isalpha() or not unicodedata.is_normalized("NFC", low):
            return self._encode(word)
        if not low.isascii():
            for c in low:
                if ord(c) not in self.shown:
                    self.shown[ord(c)] = self.bytes.pre_tokenize_str(c)[0][0]
            low = low.translate(self.shown)
        return array("I", [t.id for t in self.model.tokenize(low)]).tobytes()

    def text(self, text: str) -> bytes:
        if len(self) > self.LIMIT:
            self.clear()
            self[""] = b""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_loaded: dict[str, WordTokens] = {}


def splits_at_spaces(tokenizer_json: str) -> bool:
    """Whether the parts of a text between spaces can be encoded one by one."""
    from tokenizers import Tokenizer

    ids = lambda text: Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
    parts = ["one", "Two,", "3", "-", "été"]
    return ids("  ".join(parts) + "\n") == [i for p in parts for i in ids(p)]


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, window: int = 4096) -> DataFrame:
    """(doc_id, start, length, doc_tokens, ids): ids as little-endian uint32."""
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = f.read()
    if not splits_at_spaces(spec):
        raise ValueError("this tokenizer may join tokens across white space")
    key = hashlib.sha256(spec.encode()).hexdigest()
    spec = docs.sparkSession.sparkContext.broadcast(spec)
    end = array("I", [end_id]).tobytes()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _loaded:  # one tokenizer per worker process, over all its tasks
            _loaded.clear()
            _loaded[key] = WordTokens(spec.value)
        tokens = _loaded[key]
        for batch in batches:
            rows, size = [], 0
            for doc, text in zip(batch[0].to_pylist(), batch[1]):
                ids = tokens.text(text.as_py() or "") + end
                n = len(ids) // 4
                for start in range(0, n, window):
                    piece = ids[4 * start:4 * (start + window)]
                    rows.append((doc, start, len(piece) // 4, n, piece))
                size += len(ids)
                if size > 16_000_000:
                    yield _batch(rows)
                    rows, size = [], 0
            if rows:
                yield _batch(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES_SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
        names=["doc_id", "start", "length", "doc_tokens", "ids"])


def fillings(total: int) -> list[tuple[int, ...]]:
    """Every set of one to three lengths that adds up to ``total``."""
    return [(total,)] + [(a, total - a) for a in range((total + 1) // 2, total)] + [
        (a, b, total - a - b) for a in range((total + 2) // 3, total - 1)
        for b in range((total - a + 1) // 2, min(a, total - a - 1) + 1)]


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, rounds: int = 2000) -> np.ndarray:
    """x >= 0 that minimizes |a x - b|, by the active-set method: free the
    variable with the steepest descent, solve, and step back to the first
    bound that the solution crosses."""
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    tolerance = 1e-9 * max(1.0, float(np.abs(b).max(initial=0)))
    for _ in range(rounds):
        slope = a.T @ (b - a @ x)
        slope[free] = -np.inf
        best = int(slope.argmax())
        if slope[best] <= tolerance:
            break
        free[best] = True
        while True:
            p = np.flatnonzero(free)
            part = a[:, p]
            s = np.linalg.solve(part.T @ part + 1e-10 * np.eye(len(p)), part.T @ b)
            if (s > 0).all():
                x[:] = 0
                x[p] = s
                break
            low = s <= 0
            step = (x[p][low] / np.maximum(x[p][low] - s[low], 1e-300)).min()
            x[p] += step * (s - x[p])
            x[p[low & (x[p] <= tolerance)]] = 0
            free &= x > 0
            if not free.any():
                break
    return x


def plan_windows(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """[(lengths, repeats)] that uses counts[i] pieces of length i exactly once
    each; no entry's lengths exceed len(counts) - 1 in total."""
    total, left, plan = len(counts) - 1, counts.astype(np.int64).copy(), []

    def take(lengths: tuple[int, ...], repeats: int) -> None:
        if repeats > 0:
            np.subtract.at(left, list(lengths), repeats)
            plan.append((lengths, repeats))

    sets = [s for s in fillings(total) if all(counts[v] for v in s)]
    if sets:
        use = np.zeros((total + 1, len(sets)))
        for j, s in enumerate(sets):
            np.add.at(use[:, j], list(s), 1)
        x = non_negative_least_squares(use, counts.astype(float))
        for j in np.argsort(-x, kind="stable"):
            if x[j] < 0.5:
                break
            most = min(left[v] // sets[j].count(v) for v in sets[j])
            take(sets[j], int(min(round(x[j]), most)))
    while left.any():
        room, chosen = total, []
        free = left.copy()
        while room and (fits := np.flatnonzero(free[:room + 1])).size:
            v = int(fits[-1])
            n = int(min(room // v, free[v]))
            chosen += [v] * n
            free[v] -= n
            room -= n * v
        take(tuple(chosen), int(min(left[v] // chosen.count(v) for v in set(chosen))))
    return plan


def pack_pieces(pieces: DataFrame, window: int = 4096) -> DataFrame:
    """The pieces with sequence_id and offset.

    ``pieces`` needs doc_id, start and length (1 to ``window``, which is a
    multiple of ``CLASSES``). It is written
    to the shared folder once, since making it is costly and it is read thrice.
    """
    if window % CLASSES:
        raise ValueError(f"the window must be a multiple of {CLASSES}")
    spark = pieces.sparkSession
    path = new_run_dir(spark, "packing")
    pieces.drop("sequence_id", "offset").write.parquet(path)
    unit = window // CLASSES
    stored = spark.read.parquet(path).withColumn("_class", F.ceil(F.col("length") / unit).cast("int"))
    histogram = np.zeros(CLASSES + 1, np.int64)
    for c, n in stored.groupBy("_class").count().collect():  # at most one row per class
        histogram[c] = n
    blocks = int(histogram.sum() // ROWS_PER_BLOCK) + 1

    slots, used, sequence = [], np.zeros(CLASSES + 1, np.int64), 0
    for lengths, repeats in plan_windows(histogram):
        for v in sorted(set(lengths), reverse=True):
            n = lengths.count(v)
            slots.append((v, int(used[v]), int(used[v] + n * repeats), sequence, n))
            used[v] += n * repeats
        sequence += repeats
    plan = spark.createDataFrame(slots, "_class int, _from long, _to long, _first long, _n int")

    order = ("doc_id", "start", "length")
    stored = stored.withColumn("_block", F.pmod(F.xxhash64("doc_id", "start"), F.lit(blocks)).cast("int"))
    before = (stored.groupBy("_class", "_block").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("_before", F.sum("n").over(Window.partitionBy("_class").orderBy("_block")) - F.col("n"))
              .drop("n"))
    ranked = (stored.withColumn("_rank", F.row_number().over(
                  Window.partitionBy("_class", "_block").orderBy(*order)) - 1)
              .join(before, ["_class", "_block"])
              .withColumn("_rank", F.col("_rank") + F.col("_before")))
    # The plan has at most a few thousand rows, whatever the number of pieces.
    placed = (ranked.join(F.broadcast(plan), "_class")
              .where("_rank >= _from AND _rank < _to")
              .withColumn("sequence_id", F.expr("_first + (_rank - _from) DIV _n")))
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("_class"), "_rank")
    return (placed.withColumn("offset", F.sum("length").over(inside) - F.col("length"))
            .select(*[c for c in pieces.columns if c not in ("sequence_id", "offset")],
                    "sequence_id", "offset"))


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the token ids of each sequence, joined in order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return (packed.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.aggregate("parts", F.lit(b""), lambda a, p: F.concat(a, p["ids"])).alias("ids")))
