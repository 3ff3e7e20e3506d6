WITH
@staged_business
@category_rows
cells AS (SELECT latitude, longitude, count(DISTINCT business_id) AS businesses,
                 count(DISTINCT CASE WHEN is_open = 1 THEN business_id END) AS open_businesses, avg(stars) AS avg_stars
          FROM staged_business WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL),
cats AS (SELECT latitude, longitude, count(DISTINCT category) AS categories FROM category_rows
         WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL)
SELECT c.*, coalesce(k.categories, 0) AS categories FROM cells c LEFT JOIN cats k USING (latitude, longitude)
