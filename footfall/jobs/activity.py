"""Activity and summary entry points over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.plans import businesses as biz
from footfall.plans import checkins as chk
from footfall.plans import staging
from footfall.plans import visitors as vis
from footfall.sources.tables import RawTables


def _daily(raw: RawTables) -> DataFrame:
    return chk.daily_checkins(staging.clean_checkin(raw.checkin))


def daily_checkins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check-ins per business and day."""
    return _daily(RawTables(spark, tables_dir))


def weekly_checkins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check-ins per business and ISO week, with the week's share of the business's check-ins."""
    return chk.weekly_checkins(_daily(RawTables(spark, tables_dir)))


def checkin_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business: active days, first and last day, and the longest quiet spell between check-ins."""
    return chk.checkin_gaps(_daily(RawTables(spark, tables_dir)))


def checkin_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check-ins by weekday and hour of day across all businesses."""
    return chk.checkin_hour_profile(RawTables(spark, tables_dir).checkin)


def top_businesses_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most checked-in businesses of each normalised city and state."""
    raw = RawTables(spark, tables_dir)
    return chk.top_businesses_per_city(_daily(raw), staging.stage_business(raw.business))


def review_checkin_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each review, the business's latest check-in day on or before it and the gap in days."""
    raw = RawTables(spark, tables_dir)
    return chk.review_checkin_asof(staging.review_columns(raw.review, ["business_id", "date"]), _daily(raw))


def category_business_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses, rows and mean stars per category."""
    return biz.category_business_counts(staging.stage_business(RawTables(spark, tables_dir).business))


def city_business_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses, open businesses and mean stars per normalised city and state."""
    return biz.city_business_summary(staging.stage_business(RawTables(spark, tables_dir).business))


def geo_cell_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses, open businesses, mean stars and categories per two-decimal coordinate cell."""
    return biz.geo_cell_summary(staging.stage_business(RawTables(spark, tables_dir).business))


def chain_branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business names carried by several IDs, and whether the reports merge them."""
    return biz.chain_branches(staging.stage_business(RawTables(spark, tables_dir).business))


def attribute_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned businesses per attribute and stored value."""
    return biz.attribute_value_counts(staging.clean_business(RawTables(spark, tables_dir).business))


def business_weekly_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly opening hours of each cleaned business from its daily spans."""
    return biz.business_weekly_hours(staging.clean_business(RawTables(spark, tables_dir).business))


def business_review_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stated stars and review counts of businesses against those computed from reviews."""
    raw = RawTables(spark, tables_dir)
    return biz.business_review_consistency(staging.stage_business(raw.business),
                                           staging.review_columns(raw.review, ["business_id", "stars"]))


def review_star_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per business and star rating."""
    return vis.review_star_histogram(staging.review_columns(RawTables(spark, tables_dir).review, ["business_id", "stars"]))


def business_review_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reviewed business: reviews, authors, mean stars, useful votes, first and last day, known ID."""
    raw = RawTables(spark, tables_dir)
    return vis.business_review_activity(
        staging.review_columns(raw.review, ["business_id", "user_id", "stars", "useful", "date"]), raw.business)


def user_tip_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tip author: tips, businesses, compliments, first and last day, known user."""
    raw = RawTables(spark, tables_dir)
    return vis.user_tip_activity(staging.stage_tip(raw.tip), raw.visitor)


def elite_year_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct elite members per year."""
    return vis.elite_year_members(RawTables(spark, tables_dir).visitor)


def friend_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per visitor: listed, distinct, existing and mutual friends."""
    return vis.friend_counts(RawTables(spark, tables_dir).visitor)


def member_cohort_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active reviewers and reviews per join-year cohort and review year."""
    raw = RawTables(spark, tables_dir)
    return vis.member_cohort_activity(staging.user_columns(raw.visitor, ["member_since"]),
                                      staging.review_columns(raw.review, ["user_id", "date"]))


def business_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business and month: reviews, mean stars and a trailing three-month mean."""
    return vis.business_monthly_trend(
        staging.review_columns(RawTables(spark, tables_dir).review, ["business_id", "stars", "date"]))


def review_text_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stars value: reviews, mean characters and words, longest text."""
    return vis.review_text_stats(staging.review_text_sizes(RawTables(spark, tables_dir).review))


def top_reviewers_by_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten authors with the most useful votes."""
    return vis.top_reviewers_by_votes(
        staging.review_columns(RawTables(spark, tables_dir).review, ["user_id", "useful"]))


def reviewer_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visitor's stated average against the mean of their rated reviews."""
    raw = RawTables(spark, tables_dir)
    return vis.reviewer_consistency(staging.user_columns(raw.visitor, ["average_stars"]),
                                    staging.review_columns(raw.review, ["user_id", "stars"]))


def city_name_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variant spellings of a place within a state mapped to one canonical spelling."""
    from footfall.plans.places import city_name_resolution as resolve
    return resolve(staging.stage_business(RawTables(spark, tables_dir).business))


def similar_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five businesses with the most similar category sets, per business."""
    from footfall.plans.similar import similar_businesses as similar
    return similar(staging.stage_business(RawTables(spark, tables_dir).business))


def review_rating_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly mean review stars per business and the change from the year before."""
    return vis.review_rating_drift(
        staging.review_columns(RawTables(spark, tables_dir).review, ["business_id", "stars", "date"]))


def tip_checkin_proximity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes from each tip to the nearest check-in at the same business on the same day."""
    raw = RawTables(spark, tables_dir)
    tips = raw.tip.distinct().withColumns({"user_id": F.lower("user_id"), "business_id": F.lower("business_id")})
    return chk.tip_checkin_proximity(raw.checkin, tips)
