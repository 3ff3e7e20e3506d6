"""Streaming queries on made-up files published in two stages with a restart in between."""

import os
import uuid

from pyspark.sql import functions as F

from footfall.plans import staging
from footfall.sources import schemas
from footfall.streaming import queries as sq
from tests.support import assert_same_rows

# made-up raw reviews; r1 repeats in the second stage, and r4 is dated long before the others
FIRST = [
    ("R1", "U1", "B1", 5.0, 1, 0, 0, "great", "2021-05-01 10:00:00"),
    ("R2", "U2", "b1", 3.0, 0, 0, 0, None, "2021-05-01 12:00:00"),
    ("R3", "U2", "B2", None, 0, 0, 0, "None", "2021-06-01 12:00:00"),
]
SECOND = [
    ("R1", "U1", "B1", 5.0, 1, 0, 0, "great", "2021-05-01 10:00:00"),
    ("R4", "U3", "B1", 1.0, 0, 0, 0, "late", "2019-01-01 09:00:00"),
    ("R5", "U3", "B2", 4.0, 0, 0, 0, "ok", "NA"),
]


def _publish(spark, rows, folder):
    spark.createDataFrame(rows, schemas.REVIEW).coalesce(1).write.mode("append").parquet(folder)


def _run_twice(spark, tmp_path, start):
    root = str(tmp_path / f"s-{uuid.uuid4().hex[:6]}")
    source = os.path.join(root, "in")
    for rows in (FIRST, SECOND):
        _publish(spark, rows, source)
        q = start(sq.file_stream(spark, source, schemas.REVIEW), root)
        q.awaitTermination()
        assert q.exception() is None
    return root


def test_clean_review_stream_drops_late_repeats(spark, tmp_path):
    root = _run_twice(spark, tmp_path, lambda s, r: sq.append_to_files(
        sq.clean_reviews_stream(s), os.path.join(r, "out"), os.path.join(r, "ckpt")))
    got = spark.read.parquet(os.path.join(root, "out"))
    expected = staging.clean_review(spark.createDataFrame(FIRST + SECOND, schemas.REVIEW))
    assert_same_rows(got.collect(), expected.collect())
    assert got.count() == 5


def test_business_ratings_changelog_folds_to_totals(spark, tmp_path):
    root = _run_twice(spark, tmp_path, lambda s, r: sq.append_changes(
        sq.business_ratings_stream(s), os.path.join(r, "changes"), os.path.join(r, "ckpt")))
    got = {r.business_id: r for r in sq.read_business_ratings(spark, os.path.join(root, "changes")).collect()}
    assert (got["b1"].reviews, got["b1"].rated, got["b1"].avg_stars) == (3, 3, 3.0)
    assert (got["b2"].reviews, got["b2"].rated, got["b2"].avg_stars) == (2, 1, 4.0)
    assert str(got["b2"].last_day) == "2021-06-01"


def test_lateness_audit_counts_late_rows(spark, tmp_path):
    root = _run_twice(spark, tmp_path, lambda s, r: sq.append_lateness(
        sq.review_lateness_stream(s), os.path.join(r, "changes"), os.path.join(r, "ckpt")))
    got = {r.business_id: r for r in sq.read_lateness_audit(spark, os.path.join(root, "changes")).collect()}
    assert got["b1"].late_rows == 1 and got["b1"].max_days_late > 800
    assert got[None].rows == 4 and got[None].late_rows == 1


def test_lateness_needs_no_python_per_business_and_counts_replayed_batches_once(spark, tmp_path):
    root = _run_twice(spark, tmp_path, lambda s, r: sq.append_lateness(
        sq.review_lateness_stream(s), os.path.join(r, "changes"), os.path.join(r, "ckpt")))
    changes = os.path.join(root, "changes")
    log, audit = spark.read.parquet(changes), sorted(map(str, sq.read_lateness_audit(spark, changes).collect()))
    assert {(r.business_id, str(r.day), r.rows) for r in log.collect()} == {("b1", "2021-05-01", 2), ("b2", "2021-06-01", 1), ("b1", "2019-01-01", 1)}
    spark.createDataFrame(log.collect(), log.schema).write.mode("append").parquet(changes)
    assert sorted(map(str, sq.read_lateness_audit(spark, changes).collect())) == audit
