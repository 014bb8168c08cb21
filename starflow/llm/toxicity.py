"""Score texts for toxicity with boosted trees over dense features.

A lexicon of word beginnings is learned from labelled texts: those that occur
almost only in toxic ones. Each text then gets a few numbers: density and
variety of lexicon hits, hits near a second-person word, capitals,
exclamation and question marks, and words with symbols or digits inside.
Gradient-boosted trees score these, and an isotonic fit turns the scores into
probabilities.

Training uses at most ``max_labelled`` labelled rows, in three separate parts
(lexicon, trees, calibration), chosen by a hash of the id.

Defined results: NULL and empty texts have all features zero and get the
score of such texts; repeated rows are scored one by one; an empty table gives
no rows; with too few labels to fit, every score is the share of toxic labels.
Only doc_id and text are read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Set

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from starflow.session import new_run_dir

FEATURES = ("density", "variety", "strongest", "aimed", "capitals", "marks", "disguised")
#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = ("you", "your", "du", "dich", "dein", "tu", "te", "toi", "vous", "votre", "usted", "tú")
NEAR = 60
WORDS = re.compile(r"[^\W\d_]+")
DISGUISED = re.compile(r"[^\W\d_][@$*#0-9]+[^\W\d_]")
MARKS = re.compile(r"[!?]")
CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]")


def _beginnings(text: str) -> set[str]:
    words = {w for w in WORDS.findall(text.lower()) if len(w) > 2}
    return {w[:n] for w in words for n in range(3, min(len(w), 9) + 1)} | {w + " " for w in words}


def learn_lexicon(texts: DataFrame, least: int = 5, purity: float = 0.9) -> dict[str, float]:
    """Word beginnings (with a closing space: whole words) and their share of
    toxic texts. ``texts`` has text and toxic."""
    def totals(some: DataFrame, among: Set[str] | None = None) -> dict[str, int]:
        """Number of texts with each term; of all terms in at least ``least``, or of those in ``among``."""
        def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen = Counter()
            for batch in batches:
                for text in batch[0].to_pylist():
                    terms = _beginnings(text or "")
                    seen.update(terms if among is None else terms & among)
            yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())],
                                             names=["term", "n"])

        sums = some.select("text").mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))
        return dict(map(tuple, sums.where(F.col("n") >= (least if among is None else 1)).collect()))

    is_toxic = F.coalesce(F.col("toxic").cast("boolean"), F.lit(False))
    toxic = totals(texts.where(is_toxic))  # bounded by the labelled sample
    clean = totals(texts.where(~is_toxic), set(toxic))
    found = {t: n / (n + clean.get(t, 0) + 1) for t, n in toxic.items() if n >= purity * (n + clean.get(t, 0))}
    return {t: v for t, v in found.items() if not any(t[:n] in found for n in range(3, len(t)))}


def features(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """``docs`` (doc_id, text and small columns) with text replaced by features."""
    import ahocorasick

    plain = docs.drop(*FEATURES)
    kept = [c for c in plain.columns if c != "text"]

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = ahocorasick.Automaton()
        for term, weight in lexicon.items():
            find.add_word(" " + term, (term, weight))
        for word in SECOND_PERSON:
            if word + " " not in lexicon:
                find.add_word(f" {word} ", ("", 0.0))
        find.make_automaton()
        for batch in batches:
            rows = [row(find, text or "") for text in batch["text"].to_pylist()]
            columns = [pa.array(c, pa.float64()) for c in zip(*rows)] if rows else [pa.array([], pa.float64())] * len(FEATURES)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *columns], names=[*kept, *FEATURES])

    def row(find, text: str) -> tuple[float, ...]:
        words, size = text.count(" ") + text.count("\n") + 1, max(len(text), 1)
        plain = " " + text.lower().translate(BREAKS) + " "
        total, terms, strongest, hits, you = 0.0, set(), 0.0, [], []
        for at, (term, weight) in find.iter(plain):
            if term:
                total += weight
                terms.add(term)
                strongest = max(strongest, weight)
                hits.append(at)
            else:
                you.append(at)
        aimed, i = 0, 0
        for at in hits:
            while i < len(you) and you[i] < at - NEAR:
                i += 1
            aimed += i < len(you) and you[i] <= at + NEAR
        return (100 * total / words, float(len(terms)), strongest, 100 * aimed / words,
                len(CAPITALS.findall(text)) / size, len(MARKS.findall(text)) / size,
                len(DISGUISED.findall(text)) / words)

    schema = StructType([*plain.select(*kept).schema.fields, *(StructField(f, DoubleType()) for f in FEATURES)])
    return plain.select(*kept, "text").mapInArrow(measure, schema)


BREAKS = str.maketrans({c: " " for c in "\t\n\r.,;:!?\"'()[]|-"})


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.7,
                   max_labelled: int = 20_000) -> DataFrame:
    """doc_id, held_out, score and predicted of every document.

    ``labels`` has doc_id and toxic; rows where ``held_out`` (a condition on
    doc_id) is true are never learned from.
    """
    spark = docs.sparkSession
    held = F.coalesce(held_out, F.lit(False)).alias("held_out")
    known = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").where(~F.coalesce(held_out, F.lit(False)))
             .groupBy("doc_id").agg(F.max("toxic").cast("double").alias("toxic")))
    share = max_labelled / max(known.count(), 1)
    draw = F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(1 << 20)) / F.lit(float(1 << 20) * min(share, 1.0))
    path = new_run_dir(spark, "toxicity")
    (docs.select("doc_id", "text").join(known.withColumn("part", draw).where("part < 1"), "doc_id")
     .write.parquet(f"{path}/labelled"))
    labelled = spark.read.parquet(f"{path}/labelled")
    lexicon = learn_lexicon(labelled.where("part < 0.4"))
    features(labelled.where("part >= 0.4"), lexicon).write.parquet(f"{path}/features")
    fitted = spark.read.parquet(f"{path}/features")
    everything = features(docs.select(F.col("doc_id"), held, "text"), lexicon)

    trees = fitted.where("part < 0.75")
    if trees.select("toxic").distinct().count() < 2 or not fitted.where("part >= 0.75").limit(1).count():
        rate = labelled.agg(F.coalesce(F.avg("toxic"), F.lit(0.0))).first()[0]
        scored = everything.withColumn("score", F.lit(float(rate)))
    else:
        pack = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        model = GBTClassifier(labelCol="toxic", maxIter=15, maxDepth=3, seed=1).fit(pack.transform(trees))
        raw = lambda df: model.transform(pack.transform(df)).withColumn("margin", vector_to_array("probability")[1])
        calibrated = IsotonicRegression(featuresCol="margin", labelCol="toxic", predictionCol="score").fit(
            raw(fitted.where("part >= 0.75")).select("margin", "toxic"))
        scored = calibrated.transform(raw(everything).select("doc_id", "held_out", "margin"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
