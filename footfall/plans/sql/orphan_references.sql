WITH
c AS (SELECT DISTINCT * FROM checkin),
r AS (SELECT DISTINCT * FROM review),
t AS (SELECT DISTINCT * FROM tip),
bk AS (SELECT DISTINCT lower(business_id) AS k FROM business WHERE business_id IS NOT NULL),
uk AS (SELECT DISTINCT lower(user_id) AS k FROM visitor WHERE user_id IS NOT NULL),
refs AS (
  SELECT 'checkin' AS entity, 'business_id' AS column_name, 'business.business_id' AS target, business_id AS ref,
         lower(business_id) IN (SELECT k FROM bk) AS hit FROM c
  UNION ALL SELECT 'review', 'business_id', 'business.business_id', business_id, lower(business_id) IN (SELECT k FROM bk) FROM r
  UNION ALL SELECT 'tip', 'business_id', 'business.business_id', business_id, lower(business_id) IN (SELECT k FROM bk) FROM t
  UNION ALL SELECT 'review', 'user_id', 'visitor.user_id', user_id, lower(user_id) IN (SELECT k FROM uk) FROM r
  UNION ALL SELECT 'tip', 'user_id', 'visitor.user_id', user_id, lower(user_id) IN (SELECT k FROM uk) FROM t
)
SELECT entity, column_name, target, count(*) AS rows, count(*) FILTER (WHERE ref IS NULL) AS null_refs,
       count(*) FILTER (WHERE ref IS NOT NULL AND NOT hit) AS orphans
FROM refs GROUP BY ALL
