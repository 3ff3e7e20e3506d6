WITH
@staged_tip
p AS (SELECT user_id, count(*) AS tips, count(DISTINCT business_id) AS businesses, sum(compliment_count) AS compliments,
             min(date) AS first_day, max(date) AS last_day FROM staged_tip WHERE user_id IS NOT NULL GROUP BY 1)
SELECT p.*, user_id IN (SELECT lower(user_id) FROM visitor WHERE user_id IS NOT NULL) AS known FROM p
