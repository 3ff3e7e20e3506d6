"""Business-level summaries: categories, cities, coordinate cells, chains, attributes, opening hours,
and stated figures against those computed from reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import lowercase, trimmed_pieces
from footfall.sources.schemas import ATTRIBUTE_FIELDS, WEEKDAYS

# An opening span H:M-H:M without zero padding: hours 0-23, minutes 0-59.
_H = r"(0|1[0-9]?|2[0-3]?|[3-9])"
_M = r"(0|[1-5][0-9]?|[6-9])"
SPAN_PATTERN = rf"^{_H}:{_M}-{_H}:{_M}$"
MINUTES_PER_DAY = 1440


def category_list(c: Column | str = "categories") -> Column:
    """Categories of one row: split at commas, trimmed, empty pieces dropped, each listed once."""
    return F.array_distinct(trimmed_pieces(c))


def category_business_counts(businesses: DataFrame) -> DataFrame:
    """Per category: staged rows listing it, distinct business IDs, and their mean stars."""
    rows = businesses.select("business_id", "stars", F.explode(category_list()).alias("category"))
    return rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("business_id").alias("businesses"),
        F.avg("stars").alias("avg_stars"))


def city_business_summary(businesses: DataFrame) -> DataFrame:
    """Per normalised (city, state): distinct businesses, distinct open businesses, mean stars."""
    return businesses.groupBy("city", "state").agg(
        F.count_distinct("business_id").alias("businesses"),
        F.count_distinct(F.when(F.col("is_open") == 1, F.col("business_id"))).alias("open_businesses"),
        F.avg("stars").alias("avg_stars"))


def geo_cell_summary(businesses: DataFrame) -> DataFrame:
    """Per two-decimal coordinate cell: distinct and open businesses, mean stars, distinct categories."""
    located = businesses.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    cells = located.groupBy("latitude", "longitude").agg(
        F.count_distinct("business_id").alias("businesses"),
        F.count_distinct(F.when(F.col("is_open") == 1, F.col("business_id"))).alias("open_businesses"),
        F.avg("stars").alias("avg_stars"))
    cats = (located.select("latitude", "longitude", F.explode(category_list()).alias("category"))
            .groupBy("latitude", "longitude").agg(F.count_distinct("category").alias("categories")))
    return (cells.join(cats, ["latitude", "longitude"], "left")
            .withColumn("categories", F.coalesce("categories", F.lit(0)).cast("long")))


def chain_branches(businesses: DataFrame) -> DataFrame:
    """Names carried by at least two business IDs, with their star values and cities, and whether
    two of the IDs share a stars value (then the reports merge them)."""
    named = businesses.where(F.col("name").isNotNull())
    per_name = named.groupBy("name").agg(
        F.count_distinct("business_id").alias("branches"), F.count_distinct("stars").alias("star_values"),
        F.count_distinct("city").alias("cities"))
    shared = (named.where(F.col("stars").isNotNull()).groupBy("name", "stars")
              .agg(F.count_distinct("business_id").alias("ids"))
              .groupBy("name").agg(F.max(F.col("ids") >= 2).alias("merged_in_reports")))
    return (per_name.where(F.col("branches") >= 2).join(shared, "name", "left")
            .withColumn("merged_in_reports", F.coalesce("merged_in_reports", F.lit(False))))


def attribute_value_counts(cleaned: DataFrame, attributes=tuple(ATTRIBUTE_FIELDS)) -> DataFrame:
    """Cleaned businesses per (attribute, stored value)."""
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes])
    return (cleaned.select(F.inline(pairs)).groupBy("attribute", "value")
            .agg(F.count(F.lit(1)).alias("businesses")))


def span_minutes(c: Column | str) -> Column:
    """Minutes open in an ``H:M-H:M`` span; closing at or before opening means the next day.
    NULL when the text is not such a span."""
    s = F.col(c) if isinstance(c, str) else c
    part = lambda i: F.regexp_extract(s, SPAN_PATTERN, i).cast("int")
    start, end = part(1) * 60 + part(2), part(3) * 60 + part(4)
    minutes = F.when(end > start, end - start).otherwise(end - start + MINUTES_PER_DAY)
    return F.when(s.rlike(SPAN_PATTERN), minutes)


def business_weekly_hours(cleaned: DataFrame, days=tuple(WEEKDAYS)) -> DataFrame:
    """Weekly opening hours of each cleaned business row from its seven daily spans."""
    mins = [span_minutes(d) for d in days]
    total = sum((F.coalesce(m, F.lit(0)) for m in mins), F.lit(0))
    parsed = sum((F.when(m.isNotNull(), 1).otherwise(0) for m in mins), F.lit(0))
    return cleaned.where(F.col("business_id").isNotNull()).select(
        "business_id", (total / 60.0).alias("weekly_hours"), parsed.cast("int").alias("open_days"),
        (F.lit(len(days)) - parsed).cast("int").alias("unparsed_days"))


def business_review_consistency(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Stated stars and review count of each staged business against its staged reviews."""
    stated = businesses.where(F.col("business_id").isNotNull()).select(
        "business_id", F.col("stars").alias("stated_stars"), F.col("review_count").alias("stated_review_count")).distinct()
    counted = reviews.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("counted_reviews"), F.avg("stars").alias("review_mean"))
    return (stated.join(counted, "business_id", "left")
            .select("business_id", "stated_stars", "stated_review_count",
                    F.coalesce("counted_reviews", F.lit(0)).alias("counted_reviews"), "review_mean",
                    (F.col("stated_stars") - F.col("review_mean")).alias("star_gap")))


def known_ids(df: DataFrame, key: str) -> DataFrame:
    """Distinct lower-cased non-NULL values of ``key`` as ``(_known_id, _known)``."""
    return (df.where(F.col(key).isNotNull()).select(lowercase(key).alias("_known_id")).distinct()
            .withColumn("_known", F.lit(True)))
