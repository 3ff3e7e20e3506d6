WITH
@clean_user
x AS (SELECT 1)
SELECT * FROM clean_user
