WITH ids AS (
  SELECT DISTINCT 'business' AS entity, business_id AS raw_id FROM business WHERE business_id IS NOT NULL
  UNION ALL SELECT DISTINCT 'visitor', user_id FROM visitor WHERE user_id IS NOT NULL
)
SELECT entity, lower(raw_id) AS lowered_id, list_sort(list(raw_id)) AS raw_ids, count(*) AS n_raw
FROM ids GROUP BY ALL HAVING count(*) >= 2
