"""The operators of this package applied to a folder of tables.

Every function takes the session and the folder and returns a result for all
rows of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.llm import (byte_model, fill_middle, line_dedup, merkle, mixing, packing,
                          quality_model, rules, similar_texts, token_files, toxicity, vectors)
from starflow.session import new_run_dir


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix weighted 5, 2, 1 takes from each document."""
    docs = _documents(spark, sf_dir).select("doc_id", "text", "source")
    return mixing.mixed_documents(docs, cycle=(5, 2, 1), max_repeats=3).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"))


def quality_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The rule ledger of every document with the verdicts of two policies."""
    return (rules.rule_ledger(_documents(spark, sf_dir))
            .withColumn("base_failed", rules.fails_policy("base-1"))
            .withColumn("kept", ~rules.fails_policy("standard-1")))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in windows of 4096 tokens, with a
    checksum of its token ids."""
    pieces = packing.token_pieces(
        _documents(spark, sf_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), packing.END_ID)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest rows of every fiftieth embedding."""
    vectors_table = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return vectors.nearest(vectors_table, F.col("id") % 50 == 0, k=5)


def similar_document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their 3-word shingles."""
    return similar_texts.similar_documents(_documents(spark, sf_dir), k=3, percent=90)


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    docs = _documents(spark, sf_dir).select("doc_id", "text", F.length("text").alias("chars_before"))
    return line_dedup.remove_repeated_lines(docs).withColumn("chars_after", F.length("text"))


def text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of each text, learned from six sevenths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return byte_model.score_texts(_documents(spark, sf_dir), held_out)


def judged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether
    its language's limit accepts it."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    docs = _documents(spark, sf_dir).select("doc_id", "lang", "text")
    return quality_model.judge_documents(docs, labels).drop("text")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return toxicity.score_toxicity(_documents(spark, sf_dir), labels, held_out)


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document's token ids lie in the files written for the corpus,
    with a checksum of what was read back."""
    path = new_run_dir(spark, "token_files")
    token_files.write_token_files(_documents(spark, sf_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
                                  packing.END_ID, f"{path}/files")
    found = token_files.read_token_files(spark, f"{path}/files", with_ids=False)
    index = token_files.document_index(found, f"{path}/index")
    return index.select("doc_id", "start", "n_tokens", "ids_crc32")


def fill_middle_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of a fill-in-the-middle example of every document and of the text
    rebuilt from it."""
    stored = fill_middle.store_frames(_documents(spark, sf_dir), new_run_dir(spark, "frames"))
    return fill_middle.middle_digests(fill_middle.plan_middles(stored, seed=7, percent=100, spm_percent=50))


def manifest_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The manifest of all documents, checked against a copy in which about half
    of the documents lost their line feeds."""
    lost = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    damaged = F.when(lost, F.regexp_replace("text", "\n", "")).otherwise(F.col("text"))
    before = [F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars")]
    leaves = _documents(spark, sf_dir).select(
        "doc_id", "source", merkle.leaf_digest([*before, F.col("text")]).alias("leaf"),
        merkle.leaf_digest([*before, damaged]).alias("found"))
    rows = merkle.manifest(leaves)
    return (rows.withColumn("whole", merkle.fold("row.leaf", "witness"))
            .withColumn("folded_root", merkle.fold("row.found", "witness")["root"])
            .select("row.doc_id", "row.leaf", "subroot", "root", F.col("whole.siblings").alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))
