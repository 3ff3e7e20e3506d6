staged_review AS (
  SELECT lower(review_id) AS review_id, lower(user_id) AS user_id, lower(business_id) AS business_id,
         stars, useful, funny, cool,
         CASE WHEN text IS NULL OR text = 'None' THEN 'NA' ELSE text END AS text,
         try_cast(nullif(regexp_extract(date, '^\s*(\d{4}-\d{2}-\d{2})', 1), '') AS DATE) AS date
  FROM (SELECT DISTINCT * FROM review) d
)
