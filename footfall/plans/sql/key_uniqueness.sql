WITH
b AS (SELECT DISTINCT * FROM business),
r AS (SELECT DISTINCT * FROM review),
v AS (SELECT DISTINCT * FROM visitor),
k AS (
  SELECT 'business' AS entity, 'business_id' AS key_column, count(business_id) AS non_null,
         count(DISTINCT business_id) AS distinct_values, count(DISTINCT lower(business_id)) AS distinct_lowered FROM b
  UNION ALL SELECT 'review', 'review_id', count(review_id), count(DISTINCT review_id), count(DISTINCT lower(review_id)) FROM r
  UNION ALL SELECT 'visitor', 'user_id', count(user_id), count(DISTINCT user_id), count(DISTINCT lower(user_id)) FROM v
)
SELECT *, non_null = distinct_values AND distinct_values = distinct_lowered AS passes FROM k
