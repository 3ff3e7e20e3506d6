category_rows AS (
  SELECT DISTINCT rid, business_id, stars, is_open, latitude, longitude, category
  FROM (SELECT rid, business_id, stars, is_open, latitude, longitude,
               regexp_replace(unnest(string_split(categories, ',')), '^\s+|\s+$', '', 'g') AS category
        FROM (SELECT row_number() OVER () AS rid, * FROM staged_business) n) x
  WHERE category <> ''
)
