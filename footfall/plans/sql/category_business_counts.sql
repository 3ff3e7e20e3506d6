WITH
@staged_business
@category_rows
x AS (SELECT 1)
SELECT category, count(*) AS rows, count(DISTINCT business_id) AS businesses, avg(stars) AS avg_stars
FROM category_rows GROUP BY 1
