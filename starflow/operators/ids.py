"""Surrogate keys.

``dense_ids`` numbers rows 1..n in an explicit order without a global
single-partition window: rows are cut into blocks (a group prefix of the
order plus ``line div block_size``), each block is counted, a running sum
over the small block table gives offsets, and ``row_number`` inside each
block adds the rest. Only the block table (one row per block) is ordered
globally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_ids(df: DataFrame, group_order: Sequence[str], line_col: str,
              id_col: str = "id", start: int = 1,
              block_size: int = 1 << 20) -> DataFrame:
    """Add ``id_col`` = start, start+1, ... in order (group_order..., line_col)."""
    block = [*group_order, "_blk"]
    keyed = df.withColumn("_blk", F.floor(F.col(line_col) / F.lit(block_size)))
    counts = keyed.groupBy(*block).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(*block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*block, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    offsets = offsets.withColumn("_start", F.lit(int(start)).cast("bigint"))
    # A NULL group value must still find its block, hence the null-safe join.
    cond = [keyed[c].eqNullSafe(offsets[c]) for c in block]
    joined = keyed.join(offsets, cond, "inner").select(
        keyed["*"], offsets["_off"], offsets["_start"])
    within = Window.partitionBy(*block).orderBy(line_col)
    return (joined
            .withColumn(id_col, (F.col("_start") + F.col("_off")
                                 + F.row_number().over(within) - 1).cast("bigint"))
            .drop("_blk", "_off", "_start"))


def unique_ids(df: DataFrame, id_col: str = "id", start: int = 0) -> DataFrame:
    """Unique, increasing-per-partition bigint ids with gaps (no shuffle)."""
    return df.withColumn(id_col, F.monotonically_increasing_id() + F.lit(start))


def dense_index(df: DataFrame, col: str, index_col: str = "index") -> DataFrame:
    """Distinct values of ``col`` numbered 0..n-1 (an int index), computed in parallel.

    Each partition numbers its values; a running sum over the per-partition
    counts (one row per partition) makes the numbers global. The result is
    checkpointed to the shared folder so the numbering stays fixed however
    often it is read.
    """
    values = df.select(col).distinct()
    numbered = (values.withColumn("_pid", F.spark_partition_id())
                .withColumn("_pos", F.monotonically_increasing_id())
                .checkpoint())
    out = dense_ids(numbered, ["_pid"], "_pos", "_idx", start=0)
    return out.select(col, F.col("_idx").cast("int").alias(index_col)).checkpoint()
