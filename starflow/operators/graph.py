"""Connected components over shared keys, without emitting pairs.

Input is a membership table (member, key): members that share a key are
linked. Instead of building all member pairs inside a key (quadratic on a
hot key), labels alternate between members and keys: a key takes the
smallest label of its members, a member the smallest label of its keys.
Both steps are aggregations with map-side partial combine. The loop stops
when no label changes. Each round's labels are checkpointed to the shared
folder, which cuts lineage and lets a lost executor's work be re-read rather
than recomputed from the first round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.session import shared_dir


def connected_components(memberships: DataFrame, member: str = "member",
                         key: str = "key") -> DataFrame:
    """(member, component): component is the smallest member of its component.

    Members with no key-mates form their own component. Labels compare in
    the member column's natural order (code-point order for strings). Each
    round also lowers the label of a member's label and then follows labels
    one step further, so a long chain takes about the logarithm of its length.
    """
    spark = memberships.sparkSession
    shared_dir(spark)
    edges = (memberships.select(F.col(member).alias("m"), F.col(key).alias("k"))
             .where(F.col("m").isNotNull() & F.col("k").isNotNull()).distinct()
             .checkpoint())
    labels = (memberships.select(F.col(member).alias("m")).where(F.col("m").isNotNull())
              .distinct().withColumn("label", F.col("m")))
    moved = 1
    while moved:
        key_label = edges.join(labels, "m").groupBy("k").agg(F.min("label").alias("label"))
        pushed = edges.join(key_label, "k").groupBy("m").agg(F.min("label").alias("new"))
        seen = labels.join(pushed, "m", "left").withColumn("new", F.least("label", F.coalesce("new", "label")))
        hooked = (seen.select("m", "new", F.col("label").alias("old"))
                  .unionByName(seen.where("new < label").groupBy(F.col("label").alias("m"))
                               .agg(F.min("new").alias("new")), allowMissingColumns=True)
                  .groupBy("m").agg(F.min("new").alias("label"), F.max("old").alias("old")))
        further = hooked.select(F.col("m").alias("label"), F.col("label").alias("next"))
        nxt = (hooked.join(further, "label")
               .select("m", F.col("next").alias("label"), (F.col("next") < F.col("old")).alias("moved"))
               .checkpoint())
        moved = nxt.where("moved").limit(1).count()
        labels = nxt.select("m", "label")
    return labels.select(F.col("m").alias(member), F.col("label").alias("component"))
