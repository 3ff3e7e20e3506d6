"""Approximate-summary, similarity and model entry points over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import learning, near_duplicates, sketches, staging
from footfall.plans.checkins import daily_checkins
from footfall.session import written
from footfall.sources.tables import RawTables


def approx_distinct_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct authors per business (HLL sketch, exact for small groups)."""
    return sketches.approx_distinct_reviewers(
        staging.review_columns(RawTables(spark, tables_dir).review, ["business_id", "user_id"]))


def approx_review_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile review length per stars value."""
    return sketches.approx_review_length_quantiles(
        staging.review_text_sizes(RawTables(spark, tables_dir).review))


def approx_heavy_checkin_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses holding at least one percent of all check-ins."""
    return sketches.heavy_checkin_businesses(staging.clean_checkin(RawTables(spark, tables_dir).checkin))


def review_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of reviews whose word-trigram sets are nearly the same."""
    return near_duplicates.review_near_duplicates(
        staging.review_columns(RawTables(spark, tables_dir).review, ["text"]))


def review_star_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted stars of newer reviews from a text model fitted on older ones."""
    return learning.review_star_prediction(
        staging.review_columns(RawTables(spark, tables_dir).review, ["text", "stars", "date"]))


def review_star_prediction_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the star model and the share of the most frequent rating."""
    return learning.star_prediction_quality(written(review_star_prediction(spark, tables_dir), "star-predictions"))


def _business_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = RawTables(spark, tables_dir)
    return learning.business_features(staging.clean_business(raw.business), staging.review_columns(raw.review, ["business_id", "stars", "date"]),
                                      daily_checkins(staging.clean_checkin(raw.checkin)))


def business_open_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each business is open, from profile, hours and activity."""
    return learning.business_open_prediction(written(_business_features(spark, tables_dir), "business-features"))


def business_open_prediction_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy and ROC AUC of the open-status model."""
    return learning.open_prediction_quality(written(business_open_prediction(spark, tables_dir), "open-predictions"))


def user_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitor segments by k-means over votes, fans, compliments and review activity."""
    raw = RawTables(spark, tables_dir)
    return learning.user_segments(staging.clean_user(raw.visitor),
                                  staging.review_columns(raw.review, ["user_id", "stars"]))


def review_topic_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic mix per business from an LDA model of review texts."""
    return learning.review_topic_model(
        staging.review_columns(RawTables(spark, tables_dir).review, ["business_id", "text"]))
