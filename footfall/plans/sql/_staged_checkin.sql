staged_checkin AS (
  SELECT business_id,
         try_cast(nullif(regexp_extract(piece, '^\s*(\d{4}-\d{2}-\d{2})', 1), '') AS DATE) AS date
  FROM (SELECT business_id, unnest(string_split(date, ',')) AS piece FROM (SELECT DISTINCT * FROM checkin) d
        WHERE date IS NOT NULL) p
),
daily AS (
  SELECT lower(business_id) AS business_id, date AS day, count(*) AS checkins
  FROM staged_checkin WHERE date IS NOT NULL GROUP BY 1, 2
)
