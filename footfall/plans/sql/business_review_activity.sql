WITH
@staged_review
p AS (SELECT business_id, count(*) AS reviews, count(DISTINCT user_id) AS authors, avg(stars) AS avg_stars,
             sum(useful) AS useful_votes, min(date) AS first_day, max(date) AS last_day FROM staged_review GROUP BY 1)
SELECT p.*, business_id IN (SELECT lower(business_id) FROM business WHERE business_id IS NOT NULL) AS known FROM p
