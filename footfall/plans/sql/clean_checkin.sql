WITH
@staged_checkin
x AS (SELECT 1)
SELECT business_id, date FROM staged_checkin
