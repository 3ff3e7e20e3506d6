WITH
@staged_business
x AS (SELECT 1)
SELECT * FROM staged_business
