WITH
@staged_business
x AS (SELECT 1)
SELECT city, state, count(DISTINCT business_id) AS businesses,
       count(DISTINCT CASE WHEN is_open = 1 THEN business_id END) AS open_businesses, avg(stars) AS avg_stars
FROM staged_business GROUP BY ALL
