"""Data-quality reports over the raw entities: which checks run on which columns, with which limits."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators import quality as q
from footfall.operators.quality import DATE, FLOAT, INT, TEXT
from footfall.plans.staging import copies_by_key
from footfall.sources.schemas import COMPLIMENT_FIELDS

# Expected types checked per entity.
BUSINESS_TYPES = {
    "address": TEXT, "name": TEXT, "postal_code": TEXT, "business_id": TEXT, "city": TEXT, "state": TEXT,
    "is_open": INT, "review_count": INT, "stars": FLOAT, "latitude": FLOAT, "longitude": FLOAT,
}
REVIEW_TYPES = {
    "review_id": TEXT, "user_id": TEXT, "business_id": TEXT, "text": TEXT,
    "stars": INT, "useful": INT, "funny": INT, "cool": INT, "date": DATE,
}
USER_TYPES = {
    "user_id": TEXT, "name": TEXT, "member_since": DATE, "average_stars": FLOAT,
    "review_count": INT, "useful": INT, "funny": INT, "cool": INT, "fans": INT,
    **{c: INT for c in COMPLIMENT_FIELDS if c != "compliment_note"},
}
TIP_TYPES = {"text": TEXT, "business_id": TEXT, "user_id": TEXT, "date": DATE, "compliment_count": INT}

# Maximum lengths of identifiers and state codes.
ID_LENGTH = 22
STATE_LENGTH = 2
OVERLONG_LIMITS = {
    "business": {"business_id": ID_LENGTH, "state": STATE_LENGTH},
    "checkin": {"business_id": ID_LENGTH},
    "review": {"review_id": ID_LENGTH, "user_id": ID_LENGTH, "business_id": ID_LENGTH},
    "visitor": {"user_id": ID_LENGTH},
}
ENTITY_KEYS = {"business": "business_id", "review": "review_id", "visitor": "user_id"}
PROFILE_KEYS = {"business": "business_id", "checkin": "business_id", "review": "review_id",
                "visitor": "user_id", "tip": "user_id"}
# (referring table, column, referenced table, column)
REFERENCES = [
    ("checkin", "business_id", "business", "business_id"),
    ("review", "business_id", "business", "business_id"),
    ("tip", "business_id", "business", "business_id"),
    ("review", "user_id", "visitor", "user_id"),
    ("tip", "user_id", "visitor", "user_id"),
]
OPEN_FLAGS = (0, 1)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_rows(raw: DataFrame, name: str) -> DataFrame:
    """The columns of a table that tell whether rows are repeats of each other."""
    return copies_by_key(raw, ENTITY_KEYS[name], []) if name in ("review", "visitor") else raw


def _distinct(tables: dict[str, DataFrame], name: str, cols: Iterable[str]) -> DataFrame:
    """A table without exact repeats, with at least ``cols``.

    Reviews and visitors that are equal in their key are copies, so these columns decide and wide
    ones, such as review texts, stay out of the shuffle.
    """
    if name in ("review", "visitor"):
        return copies_by_key(tables[name], ENTITY_KEYS[name], list(cols)).distinct()
    return tables[name].distinct()


def type_conformance(business: DataFrame, review: DataFrame, visitor: DataFrame, tip: DataFrame) -> DataFrame:
    """Per entity: rows whose checked columns all convert, rows where none does, rows where some fail.

    Businesses are checked as stored; the other entities after exact repeats collapse.
    """
    parts = [
        ("business", business, BUSINESS_TYPES),
        # a text converts if there is one, so its presence stands for it in the shuffle
        ("review", review.withColumn("text", F.when(F.col("text").isNotNull(), F.lit(""))).distinct(), REVIEW_TYPES),
        ("user", visitor.distinct(), USER_TYPES),
        ("tip", tip.distinct(), TIP_TYPES),
    ]
    return union_all([q.type_conformance(df, types).select(F.lit(name).alias("entity"), "*")
                      for name, df, types in parts])


def is_open_domain_check(business: DataFrame) -> DataFrame:
    return q.domain_check(business.distinct(), "is_open", OPEN_FLAGS)


def overlong_ids(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([q.overlong_values(_distinct(tables, name, limits), limits, name)
                      for name, limits in OVERLONG_LIMITS.items()])


def key_uniqueness(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([q.key_uniqueness(_distinct(tables, name, [key]), key, name) for name, key in ENTITY_KEYS.items()])


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([q.null_profile(df, name) for name, df in tables.items()])


def duplicate_tips(tip: DataFrame) -> DataFrame:
    """Raw tips occurring more than once, with their number of occurrences."""
    return q.duplicate_groups(tip)


def tip_author_coverage(tip: DataFrame, visitor: DataFrame) -> DataFrame:
    return q.key_coverage(tip, visitor, "user_id")


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    rows = []
    for entity, col, target_table, target_col in REFERENCES:
        counts = q.reference_orphans(_distinct(tables, entity, [col]), col, tables[target_table], target_col)
        rows.append(counts.select(F.lit(entity).alias("entity"), F.lit(col).alias("column_name"),
                                  F.lit(f"{target_table}.{target_col}").alias("target"), "rows", "null_refs", "orphans"))
    return union_all(rows)


def data_quality_profile(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([q.table_profile(tables[name], key, name, ID_LENGTH) for name, key in PROFILE_KEYS.items()])


def casefold_key_collisions(business: DataFrame, visitor: DataFrame) -> DataFrame:
    return q.casefold_collisions(business, "business_id", "business").unionByName(
        q.casefold_collisions(visitor, "user_id", "visitor"))
