WITH u AS (SELECT DISTINCT * FROM visitor WHERE user_id IS NOT NULL),
r AS (SELECT lower(user_id) AS user_id, regexp_replace(elite, '(^|,)20,20(,|$)', '\12020\2') AS e FROM u),
r2 AS (SELECT user_id, regexp_replace(e, '(^|,)20,20(,|$)', '\12020\2') AS e FROM r),
p AS (SELECT user_id, trim(unnest(string_split(e, ','))) AS piece FROM r2)
SELECT CAST(piece AS INTEGER) AS year, count(DISTINCT user_id) AS members FROM p WHERE regexp_matches(piece, '^\d{4}$') GROUP BY 1
