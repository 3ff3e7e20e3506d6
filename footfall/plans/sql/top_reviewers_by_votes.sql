WITH
@staged_review
p AS (SELECT user_id, sum(useful) AS useful_votes, count(*) AS reviews FROM staged_review GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY useful_votes DESC NULLS LAST, user_id) AS INTEGER) AS rank, user_id,
       CAST(useful_votes AS BIGINT) AS useful_votes, reviews
FROM p ORDER BY rank LIMIT 10
