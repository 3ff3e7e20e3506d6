"""Loading the raw tables from a folder of Parquet files with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.session import join_path
from footfall.sources import schemas


def raw_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with the declared schema of that raw table.

    Declaring the schema skips footer-based inference and fixes column order and types; the
    scan still prunes columns and pushes filters into the Parquet reader.
    """
    schema = schemas.RAW[name]
    return spark.read.schema(schema).parquet(join_path(tables_dir, f"{name}.parquet"))


class RawTables:
    """The six raw inputs below one folder, each read lazily on first use."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = raw_table(self.spark, self.tables_dir, name)
        return self._cache[name]

    business = property(lambda self: self["business"])
    checkin = property(lambda self: self["checkin"])
    review = property(lambda self: self["review"])
    visitor = property(lambda self: self["visitor"])
    tip = property(lambda self: self["tip"])
    business_json = property(lambda self: self["business_json"])
