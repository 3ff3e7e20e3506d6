WITH
@staged_tip
x AS (SELECT 1)
SELECT * FROM staged_tip
