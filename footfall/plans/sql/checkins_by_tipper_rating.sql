WITH
@staged_checkin
@staged_tip
@clean_user
@staged_business
pairs AS (
  SELECT b.name AS business_name, b.stars AS business_stars, c.date AS checkin_date, u.average_stars AS user_average_stars
  FROM staged_checkin c
  JOIN staged_tip t ON lower(c.business_id) = t.business_id AND c.date = t.date
  JOIN clean_user u ON u.user_id = t.user_id
  JOIN staged_business b ON b.business_id = t.business_id
)
SELECT business_name, business_stars, checkin_date, CAST(weekofyear(checkin_date) AS INTEGER) AS week,
       CAST(year(checkin_date) AS INTEGER) AS year, user_average_stars, count(*) AS checkin_count
FROM pairs GROUP BY ALL ORDER BY business_name NULLS FIRST, checkin_date NULLS FIRST
