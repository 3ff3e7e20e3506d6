"""JSON Lines input and output with complete-or-absent datasets.

A dataset is the folder ``<location>/<name>``; any reader gets exactly its rows from that path. It is
written next to the datasets and moved to its name when Spark has committed all of it, so a write
that stops partway is never read. A replaced dataset, or a folder of that name without Spark's
``_SUCCESS`` marker, is moved to ``<location>/_replaced``, which readers skip; nothing is deleted.
A replacement that stopped between its renames is finished when the dataset is next opened here
(see :mod:`footfall.sources.swaps`). Part files follow the order of the written rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.session import join_path
from footfall.sources import files, swaps

SUCCESS = "_SUCCESS"
WRITING, REPLACED = "_writing", "_replaced"
#: Column of the folders that a keyed dataset is stored in; no part of its rows.
BUCKET = "_bucket"


def json_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read JSON Lines. With a schema nothing is inferred; malformed lines give NULL fields."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def is_complete(spark: SparkSession, location: str, name: str) -> bool:
    swaps.finish_replacements(spark, location, name)
    return files.exists(spark, join_path(location, name, SUCCESS))


def in_one_file(df: DataFrame, order: Sequence[str] = ()) -> DataFrame:
    """The rows in one partition, sorted by ``order`` with NULLs first.

    One task then sorts and writes them all; :func:`join_parts` makes a single file in parallel where it can.
    """
    gathered = df.repartition(1)
    return gathered.sortWithinPartitions(*order) if order else gathered


def json_sink(df: DataFrame, location: str, name: str, replace: bool = False) -> int:
    """Write ``df`` as the dataset ``name`` below ``location`` and return the number of rows.

    An existing finished dataset is an error unless ``replace`` is set. Write errors propagate.
    NULL fields are omitted from records. Rows are counted by the write itself.
    """
    spark = df.sparkSession
    if is_complete(spark, location, name) and not replace:
        raise FileExistsError(f"dataset {name} already exists below {location}")
    attempt, rows = write_aside(df, location, name)
    publish(spark, location, name, attempt)
    return rows


def join_parts(spark: SparkSession, source: str, location: str, name: str) -> bool:
    """Write the finished dataset ``name`` below ``source`` again below ``location``, as one data file.

    Its part files are joined in their order, by many tasks. That takes mounted file systems; elsewhere nothing is written and the result is False.
    """
    if not is_complete(spark, source, name):
        raise FileNotFoundError(f"no finished dataset {name} below {source}")
    if is_complete(spark, location, name):
        raise FileExistsError(f"dataset {name} already exists below {location}")
    attempt = f"{name}-{uuid.uuid4().hex[:12]}"
    folder = join_path(location, WRITING, attempt)
    parts = [files.mounted_path(spark, part) for part in sorted(files.data_files(spark, join_path(source, name)), key=_part_order)]
    target = files.mounted_path(spark, folder)
    if target is None or None in parts:
        return False
    files.join_files(spark, parts, join_path(target, parts[0].rsplit("/", 1)[1]))
    files.write_text(spark, join_path(folder, SUCCESS), "")
    publish(spark, location, name, attempt)
    return True


def _part_order(path: str) -> tuple[int, int, str]:
    """Sorts part files as their rows were written, also when numbers outgrow their leading zeros."""
    name = path.rsplit("/", 1)[1]
    return int(name.split("-")[1]), len(name), name


def write_aside(df: DataFrame, location: str, name: str) -> tuple[str, int]:
    """Write ``df`` beside the datasets; return the name to publish it by and the number of rows."""
    written, attempt = Observation(), f"{name}-{uuid.uuid4().hex[:12]}"
    df.observe(written, F.count(F.lit(1)).alias("rows")).write.json(join_path(location, WRITING, attempt))
    return attempt, written.get["rows"]


def publish(spark: SparkSession, location: str, name: str, attempt: str, also: Sequence[tuple[str, str]] = ()) -> None:
    """Put the folder that was written as ``attempt`` in the place of the dataset ``name``.

    ``also`` are further renames that belong to it, as paths below ``location``.
    """
    moves = [(join_path(WRITING, attempt), name), *also]
    if files.exists(spark, join_path(location, name)):
        moves.insert(0, (name, join_path(REPLACED, attempt)))
    swaps.replace_folders(spark, location, name, moves)


def read_dataset(spark: SparkSession, location: str, name: str, schema: T.StructType | str) -> DataFrame:
    """Read a finished dataset with its declared schema."""
    if not is_complete(spark, location, name):
        raise FileNotFoundError(f"no finished dataset {name} below {location}")
    return spark.read.schema(schema).json(join_path(location, name)).drop(BUCKET)


def count_rows(spark: SparkSession, location: str, name: str) -> int:
    """Rows of a dataset, counted as lines."""
    return spark.read.text(join_path(location, name)).count()
