staged_tip AS (
  SELECT lower(user_id) AS user_id, lower(business_id) AS business_id,
         CASE WHEN text IS NULL OR text = 'None' THEN 'NA' ELSE text END AS text,
         try_cast(nullif(regexp_extract(date, '^\s*(\d{4}-\d{2}-\d{2})', 1), '') AS DATE) AS date,
         compliment_count
  FROM (SELECT DISTINCT * FROM tip) d
)
