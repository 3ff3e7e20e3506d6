"""JSON Lines datasets that later batches are merged into by key.

The rows are stored in folders by a hash of their key (``_bucket=<n>``), and a merge rewrites only the
folders in which a row is new or changed. All other files stay as they are. The folders of one merge are
replaced together; see :mod:`footfall.sources.swaps`. Readers open the dataset by its path as any other.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.session import join_path
from footfall.sources import files, jsonl, swaps

LAYOUT = "_layout"


def merge_by_key(current: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Rows of ``current`` whose key is not in ``incoming``, plus all of ``incoming``.

    An incoming row replaces the stored row with its key (NULL keys match each other); merging
    the same batch twice gives the same table.
    """
    keys = incoming.select(key).distinct()
    kept = current.join(keys, current[key].eqNullSafe(keys[key]), "left_anti")
    return kept.unionByName(incoming)


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _write(rows: DataFrame, location: str, attempt: str, key: str, buckets: int) -> None:
    """Write ``rows`` in folders by bucket; large buckets are split over tasks, small ones share them."""
    dealt = rows.withColumn(jsonl.BUCKET, _bucket(key, buckets)).hint("rebalance", jsonl.BUCKET)
    dealt.write.partitionBy(jsonl.BUCKET).json(join_path(location, jsonl.WRITING, attempt))


def _prints(rows: DataFrame, key: str) -> DataFrame:
    """The key and a 128-bit hash of each row."""
    return rows.select(F.col(key).alias("key"), F.xxhash64(*rows.columns).alias("low"), F.xxhash64(F.lit(1), *rows.columns).alias("high"))


def _changed_buckets(current: DataFrame, incoming: DataFrame, key: str, buckets: int) -> list[int]:
    """The buckets, at most all of them, in which some row of ``incoming`` isn't stored as it is."""
    stored, new = _prints(current, key), _prints(incoming, key)
    same = new["key"].eqNullSafe(stored["key"]) & (new["low"] == stored["low"]) & (new["high"] == stored["high"])
    changed = new.join(stored, same, "left_anti").select(_bucket("key", buckets).alias("bucket")).distinct()
    return sorted(row.bucket for row in changed.collect())


def upsert_dataset(spark: SparkSession, location: str, name: str, incoming: DataFrame, key: str, schema: StructType,
                   buckets: int = 64) -> list[int]:
    """Merge ``incoming`` into the dataset ``name`` by ``key`` and return the buckets that were rewritten.

    A missing dataset is made with ``buckets`` folders, which then stay as many; choose them so that one
    holds some hundred megabytes. A dataset that was written without folders gets them with its first merge. A merge that
    stops leaves the dataset as before or is finished when it is next opened, and merging a batch again rewrites nothing.
    """
    rows = incoming.select(*schema.fieldNames())
    path, attempt = join_path(location, name), f"{name}-{uuid.uuid4().hex[:12]}"
    complete = jsonl.is_complete(spark, location, name)
    if not (complete and files.exists(spark, join_path(path, LAYOUT))):
        if complete:
            rows = merge_by_key(jsonl.read_dataset(spark, location, name, schema), rows, key)
        _write(rows, location, attempt, key, buckets)
        files.write_text(spark, join_path(location, jsonl.WRITING, attempt, LAYOUT), json.dumps({"key": key, "buckets": buckets}))
        jsonl.publish(spark, location, name, attempt)
        return [*range(buckets)]
    layout = json.loads(files.read_text(spark, join_path(path, LAYOUT)))
    if layout["key"] != key:
        raise ValueError(f"dataset {name} is stored by {layout['key']}, not by {key}")
    buckets = layout["buckets"]
    current = spark.read.schema(schema).json(path)  # with the bucket, so that folders without incoming rows aren't read
    held = [row[0] for row in rows.select(_bucket(key, buckets)).distinct().collect()]
    touched = _changed_buckets(current.where(F.col(jsonl.BUCKET).isin(held)).drop(jsonl.BUCKET), rows, key, buckets)
    if touched:
        old = current.where(F.col(jsonl.BUCKET).isin(touched)).drop(jsonl.BUCKET)
        _write(merge_by_key(old, rows.where(_bucket(key, buckets).isin(touched)), key), location, attempt, key, buckets)
        moves = []
        for folder in (f"{jsonl.BUCKET}={bucket}" for bucket in touched):
            if files.exists(spark, join_path(path, folder)):
                moves.append((join_path(name, folder), join_path(jsonl.REPLACED, attempt, folder)))
            moves.append((join_path(jsonl.WRITING, attempt, folder), join_path(name, folder)))
        swaps.replace_folders(spark, location, name, moves)
    return touched
