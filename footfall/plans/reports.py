"""The three check-in reports and the per-day engagement table behind them.

Check-ins carry no visitor, so they are tied to tips and reviews by *same business, same
calendar day*. A busy business-day yields check-ins x reviews combinations, so the plans never
build those pairs row by row: each side is first counted per business, day (and rating), the
counts are joined, and products of counts are summed. Only the detail report, whose rows are the
pairs themselves, expands counts back into rows, and it does so after all joins have run on the
compact counts. Tips and reviews may come with their busy days split over several tasks
(:func:`footfall.plans.staging.by_business_day`); the reports then take the same ``busy`` days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import calendar_year, iso_week
from footfall.functions.text import lowercase
from footfall.operators.relational import sort_rows, top_k

REPORT_ORDER = ["business_name", "checkin_date"]


def daily_checkin_counts(checkins: DataFrame) -> DataFrame:
    """Check-ins per lower-cased business ID and non-NULL day: ``(business_id, day, checkins)``."""
    return (checkins.where(F.col("date").isNotNull())
            .groupBy(lowercase("business_id").alias("business_id"), F.col("date").alias("day"))
            .agg(F.count(F.lit(1)).alias("checkins")))


def _parts(rows: DataFrame) -> list[str]:
    """The column that splits busy business-days, where ``rows`` were staged with one."""
    return ["day_part"] if "day_part" in rows.columns else []


def _with_checkins(counts: DataFrame, daily: DataFrame, busy: DataFrame | None) -> DataFrame:
    """``counts`` joined with the check-ins of the same business and day.

    Where the counts come in parts of a day, the day's check-ins are repeated for each part of a ``busy`` day.
    """
    if _parts(counts):
        part = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("day_part")
        daily = daily.join(F.broadcast(busy), ["business_id", "day"], "left").select(*daily.columns, part)
    return counts.join(daily, ["business_id", "day", *_parts(counts)])


def _business_dims(businesses: DataFrame) -> DataFrame:
    return businesses.where(F.col("business_id").isNotNull()).select(
        "business_id", F.col("name").alias("business_name"), F.col("stars").alias("business_stars"))


def _tip_counts(tips: DataFrame) -> DataFrame:
    return (tips.where(F.col("business_id").isNotNull() & F.col("date").isNotNull() & F.col("user_id").isNotNull())
            .groupBy("business_id", F.col("date").alias("day"), *_parts(tips), "user_id")
            .agg(F.count(F.lit(1)).alias("tips")))


def checkin_tip_detail(checkins: DataFrame, tips: DataFrame, users: DataFrame, businesses: DataFrame,
                       busy: DataFrame | None = None) -> DataFrame:
    """One row per same-day (check-in, tip) combination with business details and the tip author.

    Tips by unknown authors drop out; repeats on either side multiply. Ordered by business name,
    then check-in day, NULLs first.
    """
    daily = daily_checkin_counts(checkins)
    tip_days = _with_checkins(_tip_counts(tips), daily, busy)
    authors = users.where(F.col("user_id").isNotNull()).select(
        "user_id", F.col("name").alias("user_name"), F.col("average_stars").alias("user_average_stars"))
    places = businesses.where(F.col("business_id").isNotNull()).select(
        "business_id", F.col("name").alias("business_name"), "address", "city", "state",
        F.col("stars").alias("business_stars"))
    joined = tip_days.join(authors, "user_id").join(places, "business_id")
    expanded = joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("tips") * F.col("checkins"))))
    rows = expanded.select("business_name", "business_id", "address", "city", "state", "business_stars",
                           F.col("day").alias("checkin_date"), "user_name", "user_average_stars")
    return sort_rows(rows, REPORT_ORDER)


def _with_week_year(df: DataFrame) -> DataFrame:
    return df.withColumns({"week": iso_week("checkin_date"), "year": calendar_year("checkin_date")})


def checkins_by_tipper_rating(checkins: DataFrame, tips: DataFrame, users: DataFrame,
                              businesses: DataFrame, busy: DataFrame | None = None) -> DataFrame:
    """Same-day (check-in, tip) pairs counted per business name, stars, day and the author's average stars.

    Businesses sharing a name and stars merge. The counts sum to the detail report's row count.
    """
    daily = daily_checkin_counts(checkins)
    pairs = (_with_checkins(_tip_counts(tips), daily, busy)
             .select("business_id", "day", "user_id", (F.col("tips") * F.col("checkins")).alias("pairs")))
    raters = users.where(F.col("user_id").isNotNull()).select("user_id", F.col("average_stars").alias("user_average_stars"))
    per_business = (pairs.join(raters, "user_id")
                    .groupBy("business_id", "day", "user_average_stars").agg(F.sum("pairs").alias("pairs")))
    grouped = (per_business.join(_business_dims(businesses), "business_id")
               .groupBy("business_name", "business_stars", F.col("day").alias("checkin_date"), "user_average_stars")
               .agg(F.sum("pairs").alias("checkin_count")))
    out = _with_week_year(grouped).select("business_name", "business_stars", "checkin_date", "week", "year",
                                          "user_average_stars", "checkin_count")
    return sort_rows(out, REPORT_ORDER)


def checkins_by_review_rating(checkins: DataFrame, reviews: DataFrame, businesses: DataFrame,
                              busy: DataFrame | None = None) -> DataFrame:
    """Same-day (check-in, review) pairs counted per business name, stars, day and review stars.

    Reviews are counted per business, day and stars before the join, so the largest table is
    reduced map-side and a hot business costs one row per day and rating, not one per review.
    """
    daily = daily_checkin_counts(checkins)
    review_days = (reviews.where(F.col("business_id").isNotNull() & F.col("date").isNotNull())
                   .groupBy("business_id", F.col("date").alias("day"), *_parts(reviews), F.col("stars").alias("review_stars"))
                   .agg(F.count(F.lit(1)).alias("reviews")))
    pairs = (_with_checkins(review_days, daily, busy)
             .select("business_id", "day", "review_stars", (F.col("reviews") * F.col("checkins")).alias("pairs")))
    grouped = (pairs.join(_business_dims(businesses), "business_id")
               .groupBy("business_name", "business_stars", F.col("day").alias("checkin_date"), "review_stars")
               .agg(F.sum("pairs").alias("checkin_count")))
    out = _with_week_year(grouped).select("business_name", "business_stars", "checkin_date", "week", "year",
                                          "review_stars", "checkin_count")
    return sort_rows(out, REPORT_ORDER)


def top_checkin_review_days(report: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` rows of the review-rating report in a total order (its four key columns)."""
    return top_k(report, ["business_name", "checkin_date", "business_stars", "review_stars"], k)


def same_day_engagement(checkins: DataFrame, tips: DataFrame, reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Per known business and check-in day: check-ins, tips, reviews, and the pairs each report counts."""
    known = businesses.where(F.col("business_id").isNotNull()).select("business_id")
    daily = daily_checkin_counts(checkins).join(known, "business_id", "left_semi")
    tip_days = (tips.where(F.col("date").isNotNull())
                .groupBy("business_id", F.col("date").alias("day")).agg(F.count(F.lit(1)).alias("tips")))
    review_days = (reviews.where(F.col("date").isNotNull())
                   .groupBy("business_id", F.col("date").alias("day")).agg(F.count(F.lit(1)).alias("reviews")))
    joined = (daily.join(tip_days, ["business_id", "day"], "left")
              .join(review_days, ["business_id", "day"], "left")
              .fillna(0, ["tips", "reviews"]))
    return joined.select("business_id", "day", "checkins", "tips", "reviews",
                         (F.col("checkins") * F.col("tips")).alias("tip_pairs"),
                         (F.col("checkins") * F.col("reviews")).alias("review_pairs"))
