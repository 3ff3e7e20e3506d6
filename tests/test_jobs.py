"""The writing jobs: complete-or-absent datasets, refusal to overwrite, restarts, round trips,
JSON ingest and merges."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from footfall.jobs import cleaning, reporting_job
from footfall.plans import ingest, staging
from footfall.session import join_path
from footfall.sources import files, jsonl, keyed, schemas
from footfall.sources.tables import RawTables
from tests.support import assert_same_rows


def _out(tmp_path):
    return str(tmp_path / f"out-{uuid.uuid4().hex[:6]}")


def test_run_cleaning_writes_counts_and_refuses_overwrite(spark, sf001, tmp_path):
    raw = cleaning._raw(spark, sf001)
    out = _out(tmp_path)
    summary = {r.dataset: r.rows_written for r in cleaning.run_cleaning(spark, raw, out).summary.collect()}
    assert set(summary) == {"business", "checkin", "review", "user", "tip"}
    assert summary["review"] == staging.clean_review(raw["review"]).count()
    assert summary["checkin"] == staging.clean_checkin(raw["checkin"]).count()
    with pytest.raises(FileExistsError):
        cleaning.run_cleaning(spark, raw, out, datasets=("tip",))
    again = cleaning.run_cleaning(spark, raw, out, replace=True, datasets=("tip",)).summary.first()
    assert again.rows_written == summary["tip"]
    checks = jsonl.read_dataset(spark, out, "quality.business", schema="check string, result string")
    import json
    found = {r.check: json.loads(r.result) for r in checks.collect() if r.check in ("summary", "raw_summary")}
    assert found["raw_summary"]["conformance_rows"] == raw["business"].count()
    assert found["summary"]["is_open_violations"] >= 0 and "business_id_distinct_lowered" in found["summary"]


def test_unfinished_attempt_is_never_read_and_resume_replaces_it(spark, sf001, tmp_path):
    raw = cleaning._raw(spark, sf001)
    out = _out(tmp_path)
    assert jsonl.json_sink(staging.clean_tip(raw["tip"]).limit(5), out, "tip") == 5
    files.delete_own(spark, join_path(out, "tip", jsonl.SUCCESS))
    assert not jsonl.is_complete(spark, out, "tip")
    with pytest.raises(FileNotFoundError):
        jsonl.read_dataset(spark, out, "tip", schemas.CLEAN_TIP)
    cleaning.run_cleaning(spark, raw, out, resume=True, datasets=("tip",))
    back = spark.read.schema(schemas.CLEAN_TIP).json(join_path(out, "tip"))
    assert_same_rows(back.collect(), staging.clean_tip(raw["tip"]).collect())


def test_reporting_restart_equals_one_run(spark, sf001, tmp_path):
    raw = reporting_job.raw_inputs(spark, sf001)
    one = {r.report: r.rows_written for r in reporting_job.run_reporting(spark, raw, _out(tmp_path)).collect()}
    out = _out(tmp_path)
    built = reporting_job.build_reports(reporting_job.staged_inputs(raw))
    jsonl.json_sink(built["checkins_by_review_rating"], out, "checkins_by_review_rating")
    files.delete_own(spark, join_path(out, "checkins_by_review_rating", jsonl.SUCCESS))
    again = {r.report: r.rows_written for r in reporting_job.run_reporting(spark, raw, out, resume=True).collect()}
    assert again == one
    back = spark.read.schema(built["checkins_by_review_rating"].schema).json(
        join_path(out, "checkins_by_review_rating"))
    assert_same_rows(back.collect(), built["checkins_by_review_rating"].collect())


def test_json_round_trip_keeps_every_value(spark, odd):
    cleaned = staging.clean_business(RawTables(spark, odd).business)
    back = cleaning.json_export_round_trip(spark, odd)
    assert back.schema == schemas.CLEAN_BUSINESS
    assert back.exceptAll(cleaned).count() == 0 and cleaned.exceptAll(back).count() == 0


def test_ingest_quarantines_malformed_lines(spark, tmp_path):
    # made-up JSON lines: good, padded, wrong types, truncated, not JSON, empty, two objects
    lines = [
        (1, '{"business_id": "b1", "name": "A", "stars": 4.5, "review_count": 3, "is_open": 1,'
            ' "attributes": {"WiFi": "free", "Caters": null}, "hours": {"Monday": "8:0-17:0"}}'),
        (2, '   {"business_id": "b2", "stars": 4, "review_count": 5.0}   '),
        (3, '{"business_id": "b3", "stars": "4.5", "review_count": "many", "is_open": 2.5, "name": 7}'),
        (4, '{"business_id": "b4", "name": "tru'),
        (5, '<html>not json</html>'),
        (6, ''),
        (7, '{"business_id": "b7"} {"business_id": "b8"}'),
        (8, '{"business_id": "b9", "attributes": "none", "hours": null}'),
    ]
    df = spark.createDataFrame(lines, schemas.BUSINESS_JSON)
    rows = {r.line_id: r for r in ingest.ingest_business_json(df).collect()}
    assert sorted(rows) == [1, 2, 3, 8]
    assert rows[1].attributes == {"WiFi": "free", "Caters": None} and rows[1].bad_types is False
    assert rows[2].stars == 4.0 and rows[2].review_count == 5 and rows[2].bad_types is False
    r3 = rows[3]
    assert (r3.stars, r3.review_count, r3.is_open, r3.name, r3.bad_types) == (None, None, None, None, True)
    assert rows[8].attributes is None and rows[8].hours is None and rows[8].bad_types is True
    out = _out(tmp_path)
    parsed, malformed = cleaning.ingest_lines(df, out)
    assert (parsed.count(), malformed) == (4, 4)
    aside = spark.read.schema("line_id long, line string").json(join_path(out, "malformed_lines"))
    assert sorted(map(tuple, aside.collect())) == [lines[i] for i in (3, 4, 5, 6)]


def test_replacing_leaves_only_the_new_rows_and_keeps_checks(spark, sf001, tmp_path):
    raw, out = cleaning._raw(spark, sf001), _out(tmp_path)
    first = cleaning.run_cleaning(spark, raw, out, datasets=("tip",))
    kept = cleaning.run_cleaning(spark, raw, out, datasets=("tip",), resume=True)
    assert_same_rows(kept.checks["tip"].collect(), first.checks["tip"].collect())
    cleaning.run_cleaning(spark, raw | {"tip": raw["tip"].limit(3)}, out, datasets=("tip",), replace=True)
    assert spark.read.json(join_path(out, "tip")).count() == 3


def test_clean_business_from_json_lifts_every_key(spark, sf001):
    lines = RawTables(spark, sf001).business_json
    out = ingest.clean_business_from_json(lines)
    keys = {k for r in ingest.business_records(lines).select(F.map_keys("attributes")).collect() for k in (r[0] or [])}
    assert keys <= set(out.columns)
    records = ingest.business_records(lines).drop("line_id", "bad_types").count()
    assert 0 < out.count() <= records


def test_merge_by_key_replaces_inserts_and_is_idempotent(spark):
    # made-up cleaned rows keyed by review_id
    cur = spark.createDataFrame([("a", 1), ("b", 2)], "review_id string, v int")
    inc = spark.createDataFrame([("b", 20), ("c", 3)], "review_id string, v int")
    once = keyed.merge_by_key(cur, inc, "review_id")
    twice = keyed.merge_by_key(once, inc, "review_id")
    assert sorted(map(tuple, once.collect())) == [("a", 1), ("b", 20), ("c", 3)]
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_ingest_flags_only_its_own_fields(spark):
    # made-up line whose address has the wrong type; address is not among the ingested fields
    df = spark.createDataFrame([(1, '{"business_id": "b1", "address": 12, "stars": 3}')], schemas.BUSINESS_JSON)
    assert ingest.ingest_business_json(df).first().bad_types is False
    assert ingest.business_records(df).first().bad_types is True
