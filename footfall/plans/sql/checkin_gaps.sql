WITH
@staged_checkin
g AS (SELECT business_id, day, datediff('day', lag(day) OVER (PARTITION BY business_id ORDER BY day), day) AS gap FROM daily),
m AS (SELECT business_id, count(*) AS active_days, min(day) AS first_day, max(day) AS last_day,
             CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap FROM g GROUP BY 1)
SELECT m.*, (SELECT min(day) FROM g WHERE g.business_id = m.business_id AND g.gap = m.longest_gap) AS gap_end FROM m
