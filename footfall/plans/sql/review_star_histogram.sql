WITH
@staged_review
x AS (SELECT 1)
SELECT business_id, stars, count(*) AS reviews FROM staged_review GROUP BY ALL
