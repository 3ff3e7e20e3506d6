"""Data-quality entry points over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.text import normalize_place_name
from footfall.plans import quality
from footfall.sources.tables import RawTables

FIVE = ("business", "checkin", "review", "visitor", "tip")


def _tables(spark: SparkSession, tables_dir: str, names=FIVE) -> dict[str, DataFrame]:
    raw = RawTables(spark, tables_dir)
    return {n: raw[n] for n in names}


def type_conformance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity: rows whose checked columns all convert to their types, rows where none or some fail, and a verdict."""
    t = _tables(spark, tables_dir)
    return quality.type_conformance(t["business"], t["review"], t["visitor"], t["tip"])


def is_open_domain_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses whose open flag lies outside 0 and 1, with a verdict."""
    return quality.is_open_domain_check(RawTables(spark, tables_dir).business)


def overlong_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifier and state values longer than allowed, per table and column, with the rows carrying them."""
    return quality.overlong_ids(_tables(spark, tables_dir))


def key_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-NULL, distinct and distinct lower-cased counts of each entity key, exposing repeats and case collisions."""
    return quality.key_uniqueness(_tables(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count of every top-level column of every raw table."""
    return quality.null_profile(_tables(spark, tables_dir, FIVE + ("business_json",)))


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw tips occurring more than once, with their number of occurrences."""
    return quality.duplicate_tips(RawTables(spark, tables_dir).tip)


def tip_author_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tip authors and how many of them are known visitors."""
    raw = RawTables(spark, tables_dir)
    return quality.tip_author_coverage(raw.tip, raw.visitor)


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check-in, review and tip rows whose business or author matches nothing, ignoring case."""
    return quality.orphan_references(_tables(spark, tables_dir))


def data_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-pass profile per raw table: repeats, key health, sentinel and NULL cells, over-long keys."""
    return quality.data_quality_profile(_tables(spark, tables_dir))


def casefold_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business and visitor IDs that differ only in letter case."""
    raw = RawTables(spark, tables_dir)
    return quality.casefold_key_collisions(raw.business, raw.visitor)


def normalize_city_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw city value (NULL included) with its canonical form."""
    cities = RawTables(spark, tables_dir).business.select(F.col("city").alias("raw_city")).distinct()
    return cities.select("raw_city", normalize_place_name("raw_city").alias("city"))
