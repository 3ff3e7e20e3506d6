WITH
@staged_checkin
@staged_review
r AS (SELECT review_id, business_id, date AS day FROM staged_review WHERE date IS NOT NULL)
SELECT r.review_id, r.business_id, r.day,
       (SELECT max(d.day) FROM daily d WHERE d.business_id = r.business_id AND d.day <= r.day) AS last_checkin,
       CAST(datediff('day', (SELECT max(d.day) FROM daily d WHERE d.business_id = r.business_id AND d.day <= r.day), r.day) AS INTEGER) AS days_since
FROM r
