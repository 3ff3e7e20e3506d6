SELECT lower(user_id) AS user_id, lower(business_id) AS business_id,
       CASE WHEN text IS NULL OR text = 'None' THEN 'NA' ELSE text END AS text,
       CASE WHEN date IS NULL OR date = 'None' THEN 'NA' ELSE date END AS date,
       compliment_count
FROM (SELECT DISTINCT * FROM tip) d
