WITH
b AS (SELECT DISTINCT * FROM business),
c AS (SELECT DISTINCT * FROM checkin),
r AS (SELECT DISTINCT * FROM review),
v AS (SELECT DISTINCT * FROM visitor),
hits AS (
  SELECT 'business' AS entity, 'business_id' AS column_name, business_id AS value FROM b WHERE length(business_id) > 22
  UNION ALL SELECT 'business', 'state', state FROM b WHERE length(state) > 2
  UNION ALL SELECT 'checkin', 'business_id', business_id FROM c WHERE length(business_id) > 22
  UNION ALL SELECT 'review', 'review_id', review_id FROM r WHERE length(review_id) > 22
  UNION ALL SELECT 'review', 'user_id', user_id FROM r WHERE length(user_id) > 22
  UNION ALL SELECT 'review', 'business_id', business_id FROM r WHERE length(business_id) > 22
  UNION ALL SELECT 'visitor', 'user_id', user_id FROM v WHERE length(user_id) > 22
)
SELECT entity, column_name, value, CAST(length(value) AS INTEGER) AS length, count(*) AS rows FROM hits GROUP BY ALL
