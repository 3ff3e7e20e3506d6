WITH
@staged_checkin
x AS (SELECT 1)
SELECT 'business' AS dataset, (SELECT count(*) FROM (SELECT DISTINCT * FROM business) d) AS rows_written
UNION ALL SELECT 'checkin', (SELECT count(*) FROM staged_checkin)
UNION ALL SELECT 'review', (SELECT count(*) FROM (SELECT DISTINCT * FROM review) d)
UNION ALL SELECT 'user', (SELECT count(*) FROM (SELECT DISTINCT * FROM visitor) d)
UNION ALL SELECT 'tip', (SELECT count(*) FROM (SELECT DISTINCT * FROM tip) d)
