"""Staging and report entry points over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.relational import sort_rows
from footfall.plans import reports, staging
from footfall.session import scratch_path
from footfall.sources import jsonl
from footfall.sources.tables import RawTables


def _review_days(raw: RawTables, cols: list[str]) -> tuple[DataFrame, DataFrame | None]:
    """Staged reviews (business, day and ``cols``) partitioned by business and day, and their busy days."""
    projected = staging.copies_by_key(raw.review, "review_id", ["business_id", "date", *cols])
    busy = staging.busy_days(projected)
    return staging.by_business_day(projected, staging.stage_review, busy), busy


def _tip_days(raw: RawTables) -> tuple[DataFrame, DataFrame | None]:
    """Staged tips partitioned by business and day, and their busy days."""
    busy = staging.busy_days(raw.tip)
    return staging.by_business_day(raw.tip, staging.stage_tip, busy), busy


def _written(report: DataFrame, name: str) -> DataFrame:
    """Write a report as a JSON Lines dataset in its order, and return it as read back in that order."""
    out = scratch_path(report.sparkSession, "report")
    jsonl.json_sink(report, out, name)
    return sort_rows(jsonl.read_dataset(report.sparkSession, out, name, report.schema), reports.REPORT_ORDER)


def stage_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses prepared for the reports: deduplicated, IDs, city, state, coordinates and categories normalised, nested records dropped."""
    return staging.stage_business(RawTables(spark, tables_dir).business)


def stage_tip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tips prepared for the reports: deduplicated, IDs lower-cased, times turned into days, missing text filled."""
    return staging.stage_tip(RawTables(spark, tables_dir).tip)


def stage_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews prepared for the reports: deduplicated, IDs lower-cased, missing text filled, times turned into days."""
    return staging.stage_review(RawTables(spark, tables_dir).review)


def checkin_tip_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every same-day pairing of a check-in and a tip, with business details and the tip author."""
    raw = RawTables(spark, tables_dir)
    tips, busy = _tip_days(raw)
    return _written(reports.checkin_tip_detail(staging.clean_checkin(raw.checkin), tips,
                                               staging.user_columns(raw.visitor, ["name", "average_stars"]),
                                               staging.stage_business(raw.business), busy), "checkin_tip_detail")


def checkins_by_tipper_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same-day check-in and tip pairings counted per business name, stars, day and the author's average stars."""
    raw = RawTables(spark, tables_dir)
    tips, busy = _tip_days(raw)
    return _written(reports.checkins_by_tipper_rating(staging.clean_checkin(raw.checkin), tips,
                                                      staging.user_columns(raw.visitor, ["average_stars"]),
                                                      staging.stage_business(raw.business), busy), "checkins_by_tipper_rating")


def checkins_by_review_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same-day check-in and review pairings counted per business name, stars, day and review stars."""
    raw = RawTables(spark, tables_dir)
    reviews, busy = _review_days(raw, ["stars"])
    return _written(reports.checkins_by_review_rating(staging.clean_checkin(raw.checkin), reviews,
                                                      staging.stage_business(raw.business), busy), "checkins_by_review_rating")


def top_checkin_review_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five rows of the review-rating report in a total order."""
    return reports.top_checkin_review_days(checkins_by_review_rating(spark, tables_dir))


def same_day_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per known business and check-in day: check-ins, tips, reviews and the pairs each report counts."""
    raw = RawTables(spark, tables_dir)
    return reports.same_day_engagement(staging.clean_checkin(raw.checkin), _tip_days(raw)[0], _review_days(raw, [])[0],
                                       staging.stage_business(raw.business))
