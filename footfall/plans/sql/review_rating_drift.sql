WITH
@staged_review
y AS (SELECT business_id, CAST(year(date) AS INTEGER) AS year, count(*) AS reviews, avg(stars) AS avg_stars
      FROM staged_review WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT a.business_id, a.year, a.reviews, a.avg_stars, b.avg_stars AS prev_avg_stars, a.avg_stars - b.avg_stars AS change
FROM y a LEFT JOIN y b ON b.business_id = a.business_id AND b.year = a.year - 1
