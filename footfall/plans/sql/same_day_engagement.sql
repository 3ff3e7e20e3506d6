WITH
@staged_checkin
@staged_tip
@staged_review
@staged_business
d AS (SELECT * FROM daily WHERE business_id IN (SELECT business_id FROM staged_business WHERE business_id IS NOT NULL)),
t AS (SELECT business_id, date AS day, count(*) AS tips FROM staged_tip WHERE date IS NOT NULL GROUP BY 1, 2),
r AS (SELECT business_id, date AS day, count(*) AS reviews FROM staged_review WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT d.business_id, d.day, d.checkins, coalesce(t.tips, 0) AS tips, coalesce(r.reviews, 0) AS reviews,
       d.checkins * coalesce(t.tips, 0) AS tip_pairs, d.checkins * coalesce(r.reviews, 0) AS review_pairs
FROM d LEFT JOIN t USING (business_id, day) LEFT JOIN r USING (business_id, day)
