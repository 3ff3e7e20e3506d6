"""Business-days that hold much of a table are spread over tasks without changing a report."""

from pyspark.sql import functions as F

from footfall.jobs import reporting_job
from tests.support import assert_same_rows


def _inputs(spark, folder):
    """The raw tables with half of all reviews and tips moved to one business and day."""
    raw = reporting_job.raw_inputs(spark, folder)
    day = raw["checkin"].where("date IS NOT NULL").select("business_id", F.split("date", ",")[0].alias("date")).orderBy("business_id").first()
    for name in ("review", "tip"):
        busy = F.pmod(F.xxhash64(*raw[name].columns), F.lit(2)) == 0
        raw[name] = raw[name].withColumns({c: F.when(busy, F.lit(day[c])).otherwise(F.col(c)) for c in ("business_id", "date")})
    return raw


def test_a_day_with_half_of_all_rows_spreads_over_tasks(spark, sf001):
    raw = _inputs(spark, sf001)
    plain, split = (reporting_job.staged_inputs(raw, rows) for rows in (10**9, 20))
    assert "busy_reviews" not in plain and "day_part" not in plain["review"].columns
    for name, busy in (("review", "busy_reviews"), ("tip", "busy_tips")):
        parts = split[busy].agg(F.max("parts")).first()[0]
        rows = raw[name].distinct().count()
        day = split[name].groupBy("business_id", "date").count().orderBy(F.desc("count")).first()
        assert day["count"] > 0.4 * rows and parts > 10
        sizes = [r["count"] for r in split[name].groupBy("business_id", "date", "day_part").count().collect()]
        assert max(sizes) < 60
    for name in ("checkins_by_review_rating", "checkins_by_tipper_rating", "checkin_tip_detail"):
        found, expected = (reporting_job.build_reports(staged)[name].collect() for staged in (split, plain))
        assert found and sum(r[-1] for r in found if name != "checkin_tip_detail") == sum(r[-1] for r in expected if name != "checkin_tip_detail")
        assert_same_rows(found, expected)
