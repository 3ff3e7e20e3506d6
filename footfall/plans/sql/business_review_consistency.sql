WITH
@staged_business
@staged_review
s AS (SELECT DISTINCT business_id, stars AS stated_stars, review_count AS stated_review_count FROM staged_business WHERE business_id IS NOT NULL),
c AS (SELECT business_id, count(*) AS counted_reviews, avg(stars) AS review_mean FROM staged_review GROUP BY 1)
SELECT s.business_id, stated_stars, stated_review_count, coalesce(counted_reviews, 0) AS counted_reviews, review_mean,
       stated_stars - review_mean AS star_gap
FROM s LEFT JOIN c USING (business_id)
