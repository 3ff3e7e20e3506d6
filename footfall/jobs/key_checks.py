"""Uniqueness of an entity's keys, kept up to date while its rows arrive in deliveries.

A delivery is compared with a stored state and never with the rows that came before. The state has
one line for each different row: its key and a 128-bit hash of the row, which tells a repeated row from another
one with the same key. An update only adds lines. It replaces the counts together with adding them, so
that a delivery that comes twice, or an update that stopped and is started again, counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.text import lowercase
from footfall.session import join_path, written
from footfall.sources import jsonl

STATE = "key string, low bigint, high bigint"
COUNTS = ["non_null", "distinct_values", "distinct_lowered"]
SCHEMA = "entity string, key_column string, non_null bigint, distinct_values bigint, distinct_lowered bigint, passes boolean"


def update_key_check(spark: SparkSession, rows: DataFrame, key: str, entity: str, out_dir: str) -> DataFrame:
    """Add the raw ``rows`` to the key check of ``entity`` below ``out_dir`` and return the check over all rows so far.

    The columns of ``rows`` decide which rows are repeats, so all deliveries must have the same. Rows
    without a key don't count. The first delivery makes the state.
    """
    name, state_dir = f"key_check_{entity}", f"keys_{entity}"
    prints = rows.where(F.col(key).isNotNull()).select(
        F.col(key).cast("string").alias("key"), F.xxhash64(*rows.columns).alias("low"), F.xxhash64(F.lit(1), *rows.columns).alias("high")).distinct()
    exists = jsonl.is_complete(spark, out_dir, name)
    counts = dict.fromkeys(COUNTS, 0)
    new, known = prints, spark.createDataFrame([], STATE)
    if exists:
        counts = jsonl.read_dataset(spark, out_dir, name, SCHEMA).first().asDict()
        state = spark.read.schema(STATE).option("recursiveFileLookup", True).json(join_path(out_dir, state_dir))
        arrived = prints.select(lowercase("key").alias("lowered")).distinct()
        known = written(state.join(arrived, lowercase(state["key"]) == arrived["lowered"], "left_semi"), "known-keys")
        new = prints.join(known, ["key", "low", "high"], "left_anti")
    new = written(new, "new-keys")
    if exists and not new.take(1):
        return jsonl.read_dataset(spark, out_dir, name, SCHEMA)
    keys = new.select("key").distinct().join(known.select("key").distinct(), "key", "left_anti")
    folded = keys.select(lowercase("key").alias("key")).distinct().join(known.select(lowercase("key").alias("key")).distinct(), "key", "left_anti")
    total, values, lowered = (counts[c] + df.count() for c, df in zip(COUNTS, (new, keys, folded)))
    check = spark.createDataFrame([(entity, key, total, values, lowered, total == values == lowered)], SCHEMA)
    added, _ = jsonl.write_aside(new, out_dir, state_dir)
    attempt, _ = jsonl.write_aside(check, out_dir, name)
    jsonl.publish(spark, out_dir, name, attempt, also=[(join_path(jsonl.WRITING, added), join_path(state_dir, added))])
    return jsonl.read_dataset(spark, out_dir, name, SCHEMA)
