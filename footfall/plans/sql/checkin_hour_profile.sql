WITH p AS (
  SELECT lower(business_id) AS business_id, trim(piece) AS piece
  FROM (SELECT business_id, unnest(string_split(date, ',')) AS piece FROM (SELECT DISTINCT * FROM checkin) d WHERE date IS NOT NULL) x
),
t AS (SELECT business_id, try_strptime(piece, '%Y-%m-%d %H:%M:%S') AS ts FROM p
      WHERE regexp_matches(piece, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$'))
SELECT CAST(isodow(ts) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS checkins,
       count(DISTINCT business_id) AS businesses
FROM t WHERE ts IS NOT NULL GROUP BY ALL
