WITH a AS (SELECT DISTINCT user_id FROM tip WHERE user_id IS NOT NULL)
SELECT count(*) AS tip_authors,
       count(*) FILTER (WHERE user_id IN (SELECT user_id FROM visitor)) AS found,
       count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM visitor WHERE user_id IS NOT NULL)) AS missing
FROM a
