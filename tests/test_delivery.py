"""Whole deliveries, the log of cleaning checks, and removal of repeated rows by their hashes."""

import json

import pytest
from pyspark.sql import functions as F

from footfall.jobs import cleaning, delivery, quality, reporting_job
from footfall.operators import relational
from footfall.plans import staging
from footfall.session import join_path
from footfall.sources import files, jsonl


@pytest.mark.parametrize("limit", [relational.BROADCAST_HASHES, 0])
def test_distinct_rows_equals_distinct(spark, monkeypatch, limit):
    monkeypatch.setattr(relational, "BROADCAST_HASHES", limit)
    rows = [(1, "a", (1.5, None)), (1, "a", (1.5, None)), (None, "a", None), (None, "a", None), (1, None, (0.0, "x")), (1, None, (-0.0, "x")), (2, "b", None)]
    frame = spark.createDataFrame(rows, "n int, t string, s struct<d: double, e: string>")
    assert sorted(map(str, relational.distinct_rows(frame).collect())) == sorted(map(str, frame.distinct().collect()))
    assert relational.distinct_rows(frame.limit(0)).count() == 0


def test_unique_rows_are_not_shuffled(spark, sf001):
    review = spark.read.parquet(join_path(sf001, "review.parquet"))
    rows = relational.distinct_rows(review)
    rows.collect()
    plan = rows._jdf.queryExecution().executedPlan().toString()
    unique = plan.split("Final Plan")[-1].split("Union")[-1].split("HashAggregate")[0]
    assert "LeftAnti" in unique and "Exchange hashpartitioning" not in unique


def test_check_log_equals_the_check_queries(spark, odd, tmp_path):
    raw = reporting_job.raw_inputs(spark, odd)
    cleaning.run_cleaning(spark, raw, str(tmp_path), datasets=("business", "checkin"))
    result = cleaning.run_cleaning(spark, raw, str(tmp_path), resume=True)
    log = {(r.dataset, r.check_name, r.column_name): r for r in cleaning.check_log(result).collect()}
    assert {d for (d, _, _), r in log.items() if r.kept} == {"business", "checkin"}
    expected = {}
    for r in quality.type_conformance(spark, odd).collect():
        expected |= {(r.entity, "conforming", "*"): r.conforming, (r.entity, "bad_all", "*"): r.bad_all}
    for r in quality.key_uniqueness(spark, odd).collect():
        entity = "user" if r.entity == "visitor" else r.entity
        expected |= {(entity, "non_null", r.key_column): r.non_null, (entity, "distinct_values", r.key_column): r.distinct_values}
    for r in quality.null_profile(spark, odd).where("table_name = 'business'").collect():
        expected["business", "null_count", r.column_name] = r.null_count
    overlong = quality.overlong_ids(spark, odd).groupBy("entity", "column_name").agg(F.sum("rows").alias("n")).collect()
    expected |= {("user" if r.entity == "visitor" else r.entity, "overlong", r.column_name): r.n for r in overlong}
    expected["tip", "repeated_groups", "*"] = quality.duplicate_groups(spark, odd).count()
    authors = quality.tip_author_coverage(spark, odd).first()
    expected |= {("tip", "tip_authors", "user_id"): authors.tip_authors, ("tip", "found", "user_id"): authors.found}
    expected["business", "violations", "is_open"] = quality.is_open_domain_check(spark, odd).first().violations
    assert {key: log[key].value for key in expected} == expected
    rest = {key: r.value for key, r in log.items() if key not in expected}
    assert all(value == 0 or check == "distinct_ids" for (_, check, _), value in rest.items()) and len(log) == 42


def test_publishing_again_leaves_the_same_datasets(spark, odd, tmp_path):
    raw = reporting_job.raw_inputs(spark, odd)
    first = sorted(map(tuple, delivery.publish(spark, raw, str(tmp_path)).collect()))
    assert sorted(map(tuple, delivery.publish(spark, raw, str(tmp_path), replace=True).collect())) == first
    tips = staging.clean_tip(raw["tip"])
    assert next(r for r in first if r[0] == "tip")[1] == tips.count() and len(first) == 8


def test_exported_files_keep_all_lines_in_order(spark, odd, tmp_path):
    summary = {r.dataset: r for r in delivery.export_single_files(spark, odd).collect()}
    assert all(r.data_files == 1 and not r.misplaced for r in summary.values()) and len(summary) == 8
    assert summary["review"].lines == staging.clean_review(reporting_job.raw_inputs(spark, odd)["review"]).count()
    days = spark.createDataFrame([("b", "2020-01-02"), ("b", "2020-01-01"), (None, "2020-01-01"), ("c", None)], "business_name string, checkin_date string")
    jsonl.json_sink(days.coalesce(1), str(tmp_path), "checkin_tip_detail")
    assert delivery.file_summary(spark, str(tmp_path), "checkin_tip_detail") == ("checkin_tip_detail", 1, 4, 2)


def test_no_task_writes_a_whole_exported_dataset(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(jsonl, "in_one_file", None)
    raw = reporting_job.raw_inputs(spark, odd)
    delivery.export(spark, raw, str(tmp_path))
    tips = jsonl.read_dataset(spark, str(tmp_path), "tip", cleaning.DATASETS["tip"][2])
    assert sorted(map(str, tips.collect())) == sorted(map(str, staging.clean_tip(raw["tip"]).collect()))


def test_exports_to_other_file_systems_have_one_writer(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "mounted_path", lambda spark, path: None)
    delivery.export(spark, reporting_job.raw_inputs(spark, odd), str(tmp_path))
    found = [delivery.file_summary(spark, str(tmp_path), name) for name in delivery.DATASETS]
    assert all(n == 1 and not misplaced for _, n, _, misplaced in found)


def test_broken_lines_are_set_aside_and_counted(spark, odd, tmp_path):
    # made-up delivery: one whole tip, twice, one that is cut off, one without any usable value
    tip = json.dumps({"user_id": "U1", "business_id": "B1", "text": "fine", "date": "2020-01-01 10:00:00", "compliment_count": 0})
    raw = reporting_job.raw_inputs(spark, odd)
    paths = {}
    for name, table in raw.items():
        paths[name] = str(tmp_path / name)
        lines = spark.createDataFrame([(tip,), (tip,), (tip[:-1],), ("{}",)], "value string") if name == "tip" else table.select(F.to_json(F.struct(*table.columns)))
        lines.write.text(paths[name])
    out = str(tmp_path / "out")
    found = {r.dataset: tuple(r)[1:] for r in delivery.clean_json_files(spark, paths, out).collect()}
    assert found["tip"] == (4, 1, 2, 2)
    assert spark.read.schema("line string").json(join_path(out, "malformed.tip")).first().line == tip[:-1]
    assert found["review"][1] == 0 and found["review"][3] == staging.clean_review(raw["review"]).count()
