"""Bringing the written check-in by review-rating report up to date when more reviews arrive.

The report adds up reviews times check-ins, so reviews that come later only add to it. An update counts
the new reviews alone and adds them to the stored counts; no review that was counted before is read again but
for its ID. The IDs are stored with the report and replaced together with it, so that a delivery that
comes twice, or an update that stopped and is started again, counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.relational import sort_rows
from footfall.plans import reports, staging
from footfall.session import join_path, written
from footfall.sources import jsonl

REPORT = "checkins_by_review_rating"
COUNTED = "counted_reviews"
SCHEMA = ("business_name string, business_stars double, checkin_date date, week int, year int, review_stars double, "
          "checkin_count bigint")


def update_review_report(spark: SparkSession, reviews: DataFrame, checkins: DataFrame, businesses: DataFrame, out_dir: str) -> int:
    """Add the raw ``reviews`` to the report below ``out_dir`` and return how many were new.

    The first call makes the report. Check-ins and businesses are those of the first call; if they change, make the report anew
    in another folder.
    """
    new = staging.copies_by_key(reviews, "review_id", ["business_id", "date", "stars"]).distinct()
    exists = jsonl.is_complete(spark, out_dir, REPORT)
    if exists:
        counted = spark.read.schema("review_id string").option("recursiveFileLookup", True).json(join_path(out_dir, COUNTED))
        new = new.join(counted, "review_id", "left_anti")
    new = written(new, "new-reviews")
    n = new.count()
    if exists and not n:
        return 0
    added = reports.checkins_by_review_rating(staging.clean_checkin(checkins), staging.staged_review_rows(new), staging.stage_business(businesses))
    if exists:
        both = jsonl.read_dataset(spark, out_dir, REPORT, SCHEMA).unionByName(added)
        groups = [c for c in both.columns if c != "checkin_count"]
        added = sort_rows(both.groupBy(*groups).agg(F.sum("checkin_count").alias("checkin_count")), reports.REPORT_ORDER)
    ids, _ = jsonl.write_aside(new.select("review_id"), out_dir, COUNTED)
    report, _ = jsonl.write_aside(added, out_dir, REPORT)
    jsonl.publish(spark, out_dir, REPORT, report, also=[(join_path(jsonl.WRITING, ids), join_path(COUNTED, ids))])
    return n
