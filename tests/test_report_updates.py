"""Updates of the written review report against one made from all reviews at once."""

import glob

from pyspark.sql import functions as F

from footfall.jobs import report_updates, reporting
from footfall.sources import jsonl
from footfall.sources.tables import RawTables


def _report(spark, out):
    return jsonl.read_dataset(spark, out, report_updates.REPORT, report_updates.SCHEMA)


def test_updates_equal_a_report_of_all_reviews(spark, sf001, tmp_path):
    raw, out = RawTables(spark, sf001), str(tmp_path)
    part = F.pmod(F.xxhash64("review_id"), F.lit(3))
    sizes = [report_updates.update_review_report(spark, raw.review.where(part == i), raw.checkin, raw.business, out) for i in range(3)]
    assert min(sizes) > 0 and sum(sizes) == raw.review.select("review_id").distinct().count()
    full = reporting.checkins_by_review_rating(spark, sf001)
    assert _report(spark, out).exceptAll(full).count() == 0 == full.exceptAll(_report(spark, out)).count()
    files = glob.glob(f"{out}/{report_updates.REPORT}/part-*")
    assert report_updates.update_review_report(spark, raw.review.where(part < 2), raw.checkin, raw.business, out) == 0
    assert files and glob.glob(f"{out}/{report_updates.REPORT}/part-*") == files


def test_a_report_without_reviews_can_be_updated(spark, odd, tmp_path):
    raw, out = RawTables(spark, odd), str(tmp_path)
    assert report_updates.update_review_report(spark, raw.review.limit(0), raw.checkin, raw.business, out) == 0
    assert _report(spark, out).count() == 0
    report_updates.update_review_report(spark, raw.review, raw.checkin, raw.business, out)
    full = reporting.checkins_by_review_rating(spark, odd)
    assert _report(spark, out).exceptAll(full).count() == 0 == full.exceptAll(_report(spark, out)).count()
