"""How the rows of stored Parquet tables lie in their files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: One task compares at most 2**CHUNK_BITS rows of a key in order.
CHUNK_BITS = 20


def clustering_report(spark: SparkSession, path: str, table: str, keys: Sequence[str], sort_column: str) -> DataFrame:
    """One row: how many partition keys are split, scattered or unsorted.

    A key is split if several files hold it, scattered if a file holds another
    key's row between its rows, and unsorted if ``sort_column`` ever fails to
    rise from one of its rows to the next. Row positions come from the files
    themselves. Long runs are compared in chunks, and then from chunk to chunk.
    """
    rows = spark.read.parquet(path).select(
        F.struct(*keys).alias("key"), F.col(sort_column).alias("value"),
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    rows = rows.withColumn("chunk", F.shiftright("place", CHUNK_BITS))
    inside = Window.partitionBy("key", "file", "chunk").orderBy("place")
    rises = lambda value, before: F.coalesce(F.col(value) > before, F.lit(False))
    before = F.lag("value").over(inside)
    chunks = (rows.withColumn("falls", F.row_number().over(inside) > 1)
              .withColumn("falls", F.col("falls") & ~rises("value", before))
              .groupBy("key", "file", "chunk")
              .agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"), F.max("place").alias("last"),
                   F.min_by("value", "place").alias("first_value"), F.max_by("value", "place").alias("last_value"),
                   F.max("falls").alias("falls")))
    across = Window.partitionBy("key", "file").orderBy("chunk")
    later = F.row_number().over(across) > 1
    files = (chunks.withColumn("falls", F.col("falls") | (later & ~rises("first_value", F.lag("last_value").over(across))))
             .groupBy("key", "file")
             .agg(F.sum("n").alias("n"), F.max("falls").alias("unsorted"),
                  (F.max("last") - F.min("first") + 1 > F.sum("n")).alias("scattered")))
    per_key = files.groupBy("key").agg(F.sum("n").alias("n"), (F.count(F.lit(1)) > 1).alias("split"),
                                       F.max("scattered").alias("scattered"), F.max("unsorted").alias("unsorted"))
    return per_key.agg(
        F.lit(table).alias("table_name"), F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
        F.count(F.lit(1)).alias("partition_keys"),
        *[F.count_if(name).alias(f"{name}_keys") for name in ("split", "scattered", "unsorted")])
