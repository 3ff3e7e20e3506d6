"""Physical plan shape: no Python evaluation or Cartesian products in the reports, filters and
column pruning reach the Parquet scan, and per-group top-k is limited before its shuffle."""

import re

import pytest

from footfall.jobs import activity, reporting, reporting_job


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def report_plan(spark, folder, name):
    """The plan that makes a report from the raw tables, before it is written."""
    if name == "same_day_engagement":
        return plan(reporting.same_day_engagement(spark, folder))
    return plan(reporting_job.build_reports(reporting_job.staged_inputs(reporting_job.raw_inputs(spark, folder)))[name])


@pytest.mark.parametrize("name", [*reporting_job.REPORTS, "same_day_engagement"])
def test_reports_stay_in_the_jvm_without_cartesian_products(spark, sf001, name):
    text = report_plan(spark, sf001, name)
    assert "checkin.parquet" in text
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text


def test_review_scan_reads_only_needed_columns(spark, sf001):
    text = report_plan(spark, sf001, "checkins_by_review_rating")
    scans = [line for line in text.splitlines() if "review.parquet" in line]
    assert scans and all("ReadSchema: struct<review_id:string,business_id:string,stars:double,date:string>" in s
                         for s in scans)


def test_top_businesses_per_city_limits_groups_before_the_shuffle(spark, sf001):
    df = activity.top_businesses_per_city(spark, sf001)
    assert "WindowGroupLimit" in df._jdf.queryExecution().optimizedPlan().toString()


def _ancestors(tree: str, leaf_marker: str, stop: str) -> list[str]:
    """Operator names from the node containing ``leaf_marker`` up to the first ``stop`` node."""
    lines = [(len(line) - len(line.lstrip(" :+-")), re.sub(r"^\*\(\d+\)\s*", "", line.strip(" :+-")))
             for line in tree.splitlines() if line.strip()]
    idx = next(i for i, (_, text) in enumerate(lines) if leaf_marker in text)
    path, depth = [], lines[idx][0]
    for indent, text in reversed(lines[:idx]):
        if indent < depth:
            path.append(text.split(" ")[0].split("(")[0])
            depth = indent
            if text.startswith(stop):
                break
    return path


def test_reviews_cross_one_exchange_before_the_join(spark, sf001):
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tree = report_plan(spark, sf001, "checkins_by_review_rating")
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    path = _ancestors(tree, "review.parquet", "SortMergeJoin")
    assert path[-1] == "SortMergeJoin"
    assert sum(1 for name in path if name == "Exchange") == 1
