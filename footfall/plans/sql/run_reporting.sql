WITH
@staged_checkin
@staged_tip
@staged_review
@clean_user
@staged_business
tip_pairs AS (
  SELECT b.name, b.stars, c.date, u.average_stars
  FROM staged_checkin c
  JOIN staged_tip t ON lower(c.business_id) = t.business_id AND c.date = t.date
  JOIN clean_user u ON u.user_id = t.user_id
  JOIN staged_business b ON b.business_id = t.business_id
),
review_pairs AS (
  SELECT b.name, b.stars, c.date, r.stars AS review_stars
  FROM staged_checkin c
  JOIN staged_review r ON lower(c.business_id) = r.business_id AND c.date = r.date
  JOIN staged_business b ON b.business_id = r.business_id
)
SELECT 'checkin_tip_detail' AS report, (SELECT count(*) FROM tip_pairs) AS rows_written
UNION ALL SELECT 'checkins_by_tipper_rating', (SELECT count(*) FROM (SELECT DISTINCT name, stars, date, average_stars FROM tip_pairs) g)
UNION ALL SELECT 'checkins_by_review_rating', (SELECT count(*) FROM (SELECT DISTINCT name, stars, date, review_stars FROM review_pairs) g)
