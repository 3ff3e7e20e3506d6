WITH
@staged_checkin
@staged_review
@staged_business
pairs AS (
  SELECT b.name AS business_name, b.stars AS business_stars, c.date AS checkin_date, r.stars AS review_stars
  FROM staged_checkin c
  JOIN staged_review r ON lower(c.business_id) = r.business_id AND c.date = r.date
  JOIN staged_business b ON b.business_id = r.business_id
)
SELECT business_name, business_stars, checkin_date, CAST(weekofyear(checkin_date) AS INTEGER) AS week,
       CAST(year(checkin_date) AS INTEGER) AS year, review_stars, count(*) AS checkin_count
FROM pairs GROUP BY ALL ORDER BY business_name NULLS FIRST, checkin_date NULLS FIRST
