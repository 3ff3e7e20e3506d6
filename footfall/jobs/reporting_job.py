"""The reporting job: stage the five raw inputs once, build the three check-in reports, write them.

Staged inputs are projected to the columns the reports use and persisted, so each raw table is
scanned and deduplicated once for all three reports. Reports are written sorted; part files
follow the sort order. A restarted run (``resume=True``) keeps reports a stopped run finished
and writes the others anew.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from footfall.plans import reports, staging
from footfall.session import scratch_path
from footfall.sources import jsonl
from footfall.sources.tables import RawTables

REPORTS = ("checkin_tip_detail", "checkins_by_tipper_rating", "checkins_by_review_rating")
SUMMARY = T.StructType([T.StructField("report", T.StringType()), T.StructField("rows_written", T.LongType())])


def staged_inputs(raw: dict[str, DataFrame], task_rows: int = 1_000_000) -> dict[str, DataFrame]:
    """The five staged inputs, projected to the report columns, and the busy days of tips and reviews if there are any.

    A business-day with more than ``task_rows`` tips or reviews is split over several tasks.
    """
    review_days = staging.copies_by_key(raw["review"], "review_id", ["business_id", "date", "stars"])
    busy = {"busy_tips": staging.busy_days(raw["tip"], task_rows), "busy_reviews": staging.busy_days(review_days, task_rows)}
    return {
        "checkin": staging.clean_checkin(raw["checkin"]).select("business_id", "date"),
        "tip": staging.by_business_day(raw["tip"], staging.stage_tip, busy["busy_tips"]).drop("text", "compliment_count"),
        "user": staging.user_columns(raw["visitor"], ["name", "average_stars"]),
        "business": staging.stage_business(raw["business"]).select(
            "business_id", "name", "address", "city", "state", "stars"),
        "review": staging.by_business_day(review_days, staging.stage_review, busy["busy_reviews"]),
    } | {name: days for name, days in busy.items() if days is not None}


def build_reports(staged: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The three reports over the staged inputs, by report name."""
    c, t, u, b, r = (staged[k] for k in ("checkin", "tip", "user", "business", "review"))
    return {
        "checkin_tip_detail": reports.checkin_tip_detail(c, t, u, b, staged.get("busy_tips")),
        "checkins_by_tipper_rating": reports.checkins_by_tipper_rating(c, t, u, b, staged.get("busy_tips")),
        "checkins_by_review_rating": reports.checkins_by_review_rating(c, r, b, staged.get("busy_reviews")),
    }


def run_reporting(spark: SparkSession, raw: dict[str, DataFrame], out_dir: str, replace: bool = False,
                  resume: bool = False) -> DataFrame:
    """Write the three reports below ``out_dir``; return rows written per report.

    The staged inputs are persisted once for all three reports, whose jobs run concurrently.
    """
    staged = {k: v.persist(StorageLevel.MEMORY_AND_DISK) for k, v in staged_inputs(raw).items()}
    try:
        built = build_reports(staged)

        def write(name: str) -> tuple[str, int]:
            if resume and jsonl.is_complete(spark, out_dir, name):
                return name, jsonl.count_rows(spark, out_dir, name)
            return name, jsonl.json_sink(built[name], out_dir, name, replace=replace or resume)

        if not replace and not resume:
            existing = [n for n in REPORTS if jsonl.is_complete(spark, out_dir, n)]
            if existing:
                raise FileExistsError(f"reports {existing} already exist below {out_dir}")
        with ThreadPoolExecutor(max_workers=len(REPORTS)) as pool:
            counts = list(pool.map(write, REPORTS))
    finally:
        for frame in staged.values():
            frame.unpersist()
    return spark.createDataFrame(counts, SUMMARY)


def raw_inputs(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The five raw tables below ``tables_dir``, read with their declared schemas."""
    tables = RawTables(spark, tables_dir)
    return {n: tables[n] for n in ("business", "checkin", "review", "visitor", "tip")}


def run_reporting_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the reporting job into a fresh output location; return rows written per report."""
    return run_reporting(spark, raw_inputs(spark, tables_dir), scratch_path(spark, "reporting"))
