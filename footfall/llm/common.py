"""Shared steps of the corpus operators: reading columns, storing intermediate tables, Arrow maps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.session import join_path, scratch_path

#: The six ASCII white-space characters that separate words, as a pattern.
SPACE = r"[\x20\x09-\x0D]"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(tables_dir, f"{name}.parquet"))


def texts(docs: DataFrame, *columns: str) -> DataFrame:
    """``doc_id``, the named columns and ``text`` with NULL as the empty text."""
    return docs.select("doc_id", *columns, F.coalesce("text", F.lit("")).alias("text"))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and read it back.

    The result no longer depends on the plan that made it, so neither a second use nor a lost
    executor repeats that work.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mapped(df: DataFrame, rows: Callable[[dict[str, list]], dict[str, list] | None], schema: str) -> DataFrame:
    """Apply ``rows`` to the columns of each Arrow batch; it returns the columns of the output."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    target = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = rows(batch.to_pydict())
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in target], schema=target)

    return df.mapInArrow(run, schema)
