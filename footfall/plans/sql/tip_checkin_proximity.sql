WITH
c AS (
  SELECT lower(business_id) AS business_id, try_strptime(trim(piece), '%Y-%m-%d %H:%M:%S') AS ts
  FROM (SELECT business_id, unnest(string_split(date, ',')) AS piece FROM (SELECT DISTINCT * FROM checkin) d WHERE date IS NOT NULL) p
  WHERE regexp_matches(trim(piece), '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
),
cv AS (SELECT * FROM c WHERE ts IS NOT NULL),
t AS (
  SELECT row_number() OVER () AS rid, lower(user_id) AS user_id, lower(business_id) AS business_id,
         try_strptime(trim(date), '%Y-%m-%d %H:%M:%S') AS tip_time
  FROM (SELECT DISTINCT * FROM tip) d
  WHERE business_id IS NOT NULL AND regexp_matches(trim(date), '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
),
tv AS (SELECT * FROM t WHERE tip_time IS NOT NULL),
best AS (
  SELECT tv.user_id, tv.business_id, tv.tip_time,
         arg_min(cv.ts, [abs(epoch(cv.ts) - epoch(tv.tip_time)), epoch(cv.ts)]) AS nearest_checkin,
         min(abs(epoch(cv.ts) - epoch(tv.tip_time))) / 60.0 AS minutes,
         count(cv.ts) AS n
  FROM tv LEFT JOIN cv ON cv.business_id = tv.business_id AND CAST(cv.ts AS DATE) = CAST(tv.tip_time AS DATE)
  GROUP BY tv.rid, tv.user_id, tv.business_id, tv.tip_time
)
SELECT user_id, business_id, tip_time, CASE WHEN n > 0 THEN nearest_checkin END AS nearest_checkin,
       CASE WHEN n > 0 THEN minutes END AS minutes
FROM best
