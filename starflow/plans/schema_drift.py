"""Which keys and value types raw JSON lines hold, and since which file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.sources.staging import is_single_object, top_level_key

# Value types by the start of a variant's type name. Numbers are told apart by
# their text, since 1.0 and 1 are the same number.
_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array", "VOID": "null"}


def log_schema_drift(lines: DataFrame, paths: Sequence[str]) -> DataFrame:
    """(json_key, value_type, lines, first_file, last_file, expected) without a given schema.

    Only lines that are one JSON object count. Keys named by ``paths`` that a
    line lacks count as type ``missing``. A line becomes a short list of
    (key, type) pairs, which is summed up before anything is exchanged.
    """
    expected = sorted({key for key in map(top_level_key, paths) if key is not None})
    known = F.array(*map(F.lit, expected)).cast("array<string>")
    parsed = lines.where(is_single_object(F.col("line"))).select(
        "src_file", F.map_entries(F.from_json("line", "map<string,variant>")).alias("typed"),
        F.map_values(F.from_json("line", "map<string,string>")).alias("texts"))

    def value_type(entry, i):
        name = F.schema_of_variant(entry["value"])
        out = F.when(F.get("texts", i).rlike("[.eE]"), "decimal").otherwise("integer")
        for start, kind in _TYPES.items():
            out = F.when(name.startswith(start), kind).otherwise(out)
        return F.struct(entry["key"].alias("json_key"), out.alias("value_type"))

    missing = F.transform(F.array_except(known, F.transform("typed", lambda e: e["key"])),
                          lambda key: F.struct(key.alias("json_key"), F.lit("missing").alias("value_type")))
    found = F.array_distinct(F.concat(F.transform("typed", value_type), missing))
    return (parsed.select("src_file", F.inline(found)).groupBy("json_key", "value_type")
            .agg(F.count(F.lit(1)).alias("lines"), F.min("src_file").alias("first_file"),
                 F.max("src_file").alias("last_file"))
            .withColumn("expected", F.col("json_key").isin(expected)))
