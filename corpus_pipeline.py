"""From raw documents to packed training windows, in five stages.

Every stage takes (session, documents, table folder) and works on all that the
one before it kept. ``run`` stores each stage's result in the shared folder
and reads it again, so a lost executor never causes earlier stages to rerun.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.llm import line_dedup, mixing, packing, quality_model, similar_texts
from starflow.session import new_run_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like the trusted texts of their language."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality_model.judge_documents(docs, labels).where("accepted").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one holds. Those that had
    nothing else, such as copies, and those without any word go."""
    cleaned = line_dedup.remove_repeated_lines(docs).where(F.col("text").rlike(mixing.WORD))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group that shares four fifths of its 5-word
    shingles. Documents without text or without doc_id all stay."""
    groups = similar_texts.similar_documents(docs, k=5, percent=80)
    firsts = groups.where("doc_id = component_id").select("doc_id").distinct()
    named = docs.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id IS NULL")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row per copy that the source weights call for."""
    return mixing.repeated(mixing.mixed_documents(docs, cycle=(5, 2, 1))).select(*docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their place in windows of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_pieces(packing.token_pieces(docs, tokenizer, packing.END_ID))


STAGES = [
    ("quality", drop_low_quality),
    ("lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("pack", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    path = new_run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
    return docs
