WITH
@staged_review
x AS (SELECT 1)
SELECT * FROM staged_review
