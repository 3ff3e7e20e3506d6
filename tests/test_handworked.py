import datetime as dt

import pytest

from footfall.operators import quality as q
from footfall.plans import quality, reports, staging
from tests.handworked import frames

D = dt.date


@pytest.fixture(scope="module")
def raw(spark):
    return frames(spark)


@pytest.fixture(scope="module")
def staged(raw):
    return {
        "checkin": staging.clean_checkin(raw["checkin"]),
        "tip": staging.stage_tip(raw["tip"]),
        "user": staging.clean_user(raw["visitor"]),
        "business": staging.stage_business(raw["business"]),
        "review": staging.stage_review(raw["review"]),
    }


def test_checkin_detail_repeats_pairs_and_drops_unknown_authors(staged):
    rows = reports.checkin_tip_detail(staged["checkin"], staged["tip"], staged["user"], staged["business"]).collect()
    assert sorted(tuple(r) for r in rows) == [
        ("Cafe One", "ab1", "1 Main St", "St pete", "FL", 4.0, D(2021, 1, 1), "Ana", 4.5),
        ("Cafe One", "ab1", "1 Main St", "St pete", "FL", 4.0, D(2021, 1, 1), "Ana", 4.5),
        ("Cafe One", "cd2", "2 High St", "New orleans", "XX", 4.0, D(2021, 1, 1), "NA", 3.0),
    ]


def test_checkins_by_tipper_rating_pairs_iso_week_with_calendar_year(staged):
    rows = reports.checkins_by_tipper_rating(staged["checkin"], staged["tip"], staged["user"], staged["business"]).collect()
    assert sorted(tuple(r) for r in rows) == [
        ("Cafe One", 4.0, D(2021, 1, 1), 53, 2021, 3.0, 1),
        ("Cafe One", 4.0, D(2021, 1, 1), 53, 2021, 4.5, 2),
    ]


def test_checkins_by_review_rating_multiplies_and_merges_chains(staged):
    rows = reports.checkins_by_review_rating(staged["checkin"], staged["review"], staged["business"]).collect()
    assert [tuple(r) for r in rows] == [
        ("Cafe One", 4.0, D(2021, 1, 1), 53, 2021, 5.0, 5),
        ("Cafe One", 4.0, D(2021, 3, 10), 10, 2021, 2.0, 1),
    ]


def test_tipper_counts_sum_to_detail_rows(staged):
    detail = reports.checkin_tip_detail(staged["checkin"], staged["tip"], staged["user"], staged["business"]).count()
    counts = reports.checkins_by_tipper_rating(staged["checkin"], staged["tip"], staged["user"], staged["business"])
    assert counts.groupBy().sum("checkin_count").first()[0] == detail


def test_staged_checkins_explode_and_keep_case(staged):
    rows = sorted(tuple(r) for r in staged["checkin"].collect())
    assert rows == [("Ab1", D(2021, 1, 1)), ("Ab1", D(2021, 1, 1)), ("Ab1", D(2021, 3, 10)), ("Cd2", D(2021, 1, 1))]


def test_business_conformance_checks(raw):
    row = q.type_conformance(raw["business"], quality.BUSINESS_TYPES).first()
    assert (row.rows, row.conforming, row.bad_all, row.bad_any, row.passes) == (3, 2, 0, 1, False)
    dom = q.domain_check(raw["business"], "is_open", (0, 1)).first()
    assert (dom.violations, dom.passes) == (1, False)
    long_state = q.overlong_values(raw["business"], {"state": 2}, "business").collect()
    assert [(r.value, r.length, r.rows) for r in long_state] == [("XMS", 3, 1)]


def test_null_profile_counts_whole_structs(raw):
    got = {r.column_name: r.null_count for r in q.null_profile(raw["business"], "business").collect()}
    assert got["address"] == 1 and got["categories"] == 1 and got["attributes"] == 2 and got["hours"] == 2
    assert sum(got.values()) == 6


def test_duplicate_tips_and_author_coverage(raw):
    dups = q.duplicate_groups(raw["tip"]).collect()
    assert len(dups) == 1 and dups[0].occurrences == 2
    cov = q.key_coverage(raw["tip"], raw["visitor"], "user_id").first()
    assert (cov.tip_authors, cov.found, cov.missing) == (3, 2, 1)


def test_clean_business_flattens_and_fills(raw):
    rows = {r.business_id: r for r in staging.clean_business(raw["business"]).collect()}
    ab1, cd2 = rows["ab1"], rows["cd2"]
    assert (ab1.Parking, ab1.WiFi, ab1.Monday, ab1.latitude, ab1.longitude) == ("NA", "free", "8:0-17:0", 27.73, -82.74)
    assert cd2.categories == "unknownCategory" and (cd2.Parking, cd2.WiFi, cd2.Monday) == ("NA", "NA", "NA")
    assert cd2.state == "XX" and rows["ef3"].address == "NA"


def test_clean_tip_keeps_null_ids_and_fills_text(spark):
    from footfall.sources import schemas
    # made-up tip rows, one without an author
    tips = spark.createDataFrame([(None, "B1", "None", None, None), ("U1", "b1", "ok", "2020-01-01", 1)], schemas.TIP)
    rows = sorted(staging.clean_tip(tips).collect(), key=lambda r: r.text)
    assert rows[0].user_id is None and rows[0].text == "NA" and rows[0].date == "NA" and rows[0].business_id == "b1"


def test_null_keys_never_join(spark, raw):
    from footfall.sources import schemas
    # made-up rows: a tip without an author and a visitor without an ID, on a day with a check-in
    tips = raw["tip"].unionByName(spark.createDataFrame([(None, "Ab1", "anon", "2021-01-01 12:00:00", 0)], schemas.TIP))
    users = raw["visitor"].unionByName(spark.createDataFrame(
        [(None, "Ghost", None, "2015-01-01", "None", "", None, None, None, None, 1.0, *[None] * 11)], schemas.USER))
    rows = reports.checkin_tip_detail(staging.clean_checkin(raw["checkin"]), staging.stage_tip(tips),
                                      staging.clean_user(users), staging.stage_business(raw["business"])).collect()
    assert len(rows) == 3 and all(r.user_name != "Ghost" for r in rows)


def test_empty_inputs_give_empty_reports(spark, raw):
    empty = {k: v.limit(0) for k, v in raw.items()}
    c, t = staging.clean_checkin(empty["checkin"]), staging.stage_tip(empty["tip"])
    u, b, r = staging.clean_user(empty["visitor"]), staging.stage_business(empty["business"]), staging.stage_review(empty["review"])
    assert reports.checkin_tip_detail(c, t, u, b).count() == 0
    assert reports.checkins_by_tipper_rating(c, t, u, b).count() == 0
    assert reports.checkins_by_review_rating(c, r, b).count() == 0
    assert reports.same_day_engagement(c, t, r, b).count() == 0
