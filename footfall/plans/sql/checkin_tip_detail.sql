WITH
@staged_checkin
@staged_tip
@clean_user
@staged_business
pairs AS (
  SELECT b.name AS business_name, b.business_id, b.address, b.city, b.state, b.stars AS business_stars,
         c.date AS checkin_date, u.name AS user_name, u.average_stars AS user_average_stars
  FROM staged_checkin c
  JOIN staged_tip t ON lower(c.business_id) = t.business_id AND c.date = t.date
  JOIN clean_user u ON u.user_id = t.user_id
  JOIN staged_business b ON b.business_id = t.business_id
)
SELECT * FROM pairs ORDER BY business_name NULLS FIRST, checkin_date NULLS FIRST
