"""Mix document sources to target weights by repeating documents.

Words are summed per source and every source gets a target: its weight's
share of all words, but no more than ``max_repeats`` times what it has. What
a full source cannot take is shared among the others by weight. A source's
rate is target / words; each of its documents is taken floor(rate) times,
plus once more when a draw from a hash of its id falls below a limit. With very
many documents the limit equals the rate's fraction. It is set where the words
drawn so far come nearest to what the source still needs, so that a source with
few documents, or with one very long one, also reaches its target.

Texts never move: words are summed by source and draw, of which there are
``DRAWS`` at most, and only these small tables are ordered. They are written to
the shared folder and read back, so Spark knows their size and broadcasts them
only below the session's broadcast threshold.

Defined results: a NULL text has no words; a NULL source is a source of its
own; a source without words keeps each document once; rows that repeat a
doc_id share one draw; rows without doc_id draw by their text. An empty table
gives an empty mix. Columns named like the added ones are replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starflow.session import new_run_dir

WORD = r"[^\x20\x09-\x0D]+"
ADDED = ("size", "source_size", "target", "copies")
DRAWS = 1 << 16


def word_count(text: Column | str) -> Column:
    """Number of runs of characters other than space and tab..carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """(source, weight): weights repeat ``cycle`` over the sources in code-point
    order, NULL last. ``sources`` has one row per source."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    values = F.array(*[F.lit(float(w)) for w in cycle])
    return sources.select("source", F.get(values, (place - 1) % len(cycle)).alias("weight"))


def source_targets(totals: DataFrame, weights: DataFrame, max_repeats: float = 3) -> DataFrame:
    """(source, source_size, target) for per-source word totals.

    With sources ordered by cap / weight, the k-th is full exactly when its
    share of what the fuller ones leave reaches its cap, so running sums give
    all targets at once. Sources without a weight get none of the mix.
    """
    by_fill = Window.orderBy("fill", F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    after = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    shares = (
        totals.join(weights.withColumnRenamed("source", "_source"),
                    F.col("source").eqNullSafe(F.col("_source")), "left")
        .select("source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight"))
        .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("fill", F.when(F.col("weight") > 0, F.col("cap") / F.col("weight")))
        .withColumn("fill", F.coalesce("fill", F.lit(float("inf"))))
        .withColumn("level", F.try_divide(
            F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)),
            F.sum("weight").over(after)))
        .withColumn("open", F.col("level") * F.col("weight") < F.col("cap"))
        .withColumn("final", F.min_by(F.when(F.col("open"), F.col("level")),
                                      F.when(F.col("open"), F.col("fill"))).over(everything))
    )
    # The first open source's level holds for it and for all later ones.
    target = F.least(F.col("cap"), F.coalesce(F.col("final") * F.col("weight"), F.col("cap")))
    return shares.select("source", "source_size", target.alias("target"))


def mixed_documents(docs: DataFrame, cycle: Sequence[float], max_repeats: float = 3,
                    seed: int = 17) -> DataFrame:
    """All documents with size, source_size, target and copies (0 or more).

    Each row stays one row; ``repeated`` turns copies into rows.
    """
    spark = docs.sparkSession
    key = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text:"), F.col("text")), F.lit(""))
    # The documents travel as one column, so no name of theirs can clash.
    sized = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ADDED]).alias("row"),
                        F.col("source").alias("from"), word_count("text").alias("size"),
                        F.pmod(F.xxhash64(F.lit(seed), key), F.lit(DRAWS)).alias("draw"))
    path = new_run_dir(spark, "mixing")
    sized.groupBy("from", "draw").agg(F.sum("size").alias("words")).write.parquet(f"{path}/draws")
    draws = spark.read.parquet(f"{path}/draws")
    totals = draws.groupBy(F.col("from").alias("source")).agg(F.sum("words").alias("source_size"))
    targets = source_targets(totals, cycled_weights(totals, cycle), max_repeats)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    targets = targets.withColumn("whole", F.floor(rate)).withColumn(
        "needed", F.col("target") - F.col("whole") * F.col("source_size"))

    upto = F.sum("words").over(Window.partitionBy("from").orderBy("draw"))
    taken = draws.select("from", (F.col("draw") + 1).alias("limit"), upto.alias("taken")).unionByName(
        draws.select("from", F.lit(0).cast("long").alias("limit"), F.lit(0).cast("long").alias("taken")).distinct())
    nearest = F.min_by("limit", F.struct(F.abs(F.col("taken") - F.col("needed")), "limit"))
    (taken.join(targets, F.col("from").eqNullSafe(F.col("source")))
     .groupBy("source", "source_size", "target", "whole").agg(nearest.alias("limit"))
     .write.parquet(f"{path}/targets"))
    targets = spark.read.parquet(f"{path}/targets")
    copies = F.col("whole") + F.when(F.col("draw") < F.col("limit"), 1).otherwise(0)
    return (sized.join(targets, F.col("from").eqNullSafe(F.col("source")))
            .select("row.*", "size", "source_size", "target", copies.cast("long").alias("copies")))


def repeated(mixed: DataFrame) -> DataFrame:
    """One row per copy that the mix takes, without the added columns."""
    return (mixed.where("copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .drop("_copy", *ADDED))
