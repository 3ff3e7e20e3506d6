WITH
@staged_checkin
w AS (SELECT business_id, CAST(yearweek(day) // 100 AS INTEGER) AS iso_year, CAST(weekofyear(day) AS INTEGER) AS iso_week,
             sum(checkins) AS checkins FROM daily GROUP BY ALL)
SELECT business_id, iso_year, iso_week, CAST(checkins AS BIGINT) AS checkins,
       checkins / sum(checkins) OVER (PARTITION BY business_id) AS share FROM w
