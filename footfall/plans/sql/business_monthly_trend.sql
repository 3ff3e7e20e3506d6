WITH
@staged_review
m AS (SELECT business_id, date_trunc('month', date)::DATE AS month, count(*) AS reviews, sum(stars) AS s, count(stars) AS n
      FROM staged_review WHERE date IS NOT NULL GROUP BY ALL)
SELECT a.business_id, a.month, a.reviews, a.s / a.n AS avg_stars,
       (SELECT sum(b.s) / sum(b.n) FROM m b WHERE b.business_id = a.business_id AND b.month <= a.month
          AND b.month >= a.month - INTERVAL 2 MONTH) AS trailing_avg
FROM m a
