WITH
@clean_user
@staged_review
r AS (SELECT user_id, count(*) AS reviews, avg(stars) AS review_mean FROM staged_review WHERE stars IS NOT NULL GROUP BY 1)
SELECT u.user_id, r.reviews, r.review_mean, u.average_stars AS stated_average, u.average_stars - r.review_mean AS gap
FROM clean_user u JOIN r USING (user_id)
