SELECT count(*) FILTER (WHERE is_open IS NOT NULL AND is_open NOT IN (0, 1)) AS violations,
       count(*) FILTER (WHERE is_open IS NOT NULL AND is_open NOT IN (0, 1)) = 0 AS passes
FROM (SELECT DISTINCT * FROM business) d
