WITH
@staged_business
n AS (SELECT * FROM staged_business WHERE name IS NOT NULL),
p AS (SELECT name, count(DISTINCT business_id) AS branches, count(DISTINCT stars) AS star_values,
             count(DISTINCT city) AS cities FROM n GROUP BY 1),
s AS (SELECT name, max(ids >= 2) AS merged FROM (SELECT name, stars, count(DISTINCT business_id) AS ids FROM n
      WHERE stars IS NOT NULL GROUP BY 1, 2) q GROUP BY 1)
SELECT p.*, coalesce(s.merged, false) AS merged_in_reports FROM p LEFT JOIN s USING (name) WHERE branches >= 2
