WITH
@staged_checkin
x AS (SELECT 1)
SELECT business_id, day, checkins FROM daily
