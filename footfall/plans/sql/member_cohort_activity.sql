WITH
@clean_user
@staged_review
c AS (SELECT DISTINCT user_id, CAST(year(try_cast(nullif(regexp_extract(member_since, '^\s*(\d{4}-\d{2}-\d{2})', 1), '') AS DATE)) AS INTEGER) AS cohort
      FROM clean_user WHERE user_id IS NOT NULL),
r AS (SELECT user_id, CAST(year(date) AS INTEGER) AS review_year FROM staged_review WHERE date IS NOT NULL)
SELECT cohort, review_year, count(DISTINCT user_id) AS active_users, count(*) AS reviews
FROM r JOIN c USING (user_id) GROUP BY ALL
