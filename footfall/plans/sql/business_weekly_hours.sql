WITH
@clean_business
d AS (
  SELECT rid, business_id, s, regexp_matches(s, '^(0|1[0-9]?|2[0-3]?|[3-9]):(0|[1-5][0-9]?|[6-9])-(0|1[0-9]?|2[0-3]?|[3-9]):(0|[1-5][0-9]?|[6-9])$') AS ok
  FROM (SELECT row_number() OVER () AS rid, business_id, unnest([Monday, Tuesday, Wednesday, Thursday, Friday, Saturday, Sunday]) AS s
        FROM clean_business WHERE business_id IS NOT NULL) x
),
m AS (
  SELECT rid, business_id, ok,
         CASE WHEN ok THEN (CAST(split_part(split_part(s, '-', 2), ':', 1) AS INTEGER) * 60 + CAST(split_part(split_part(s, '-', 2), ':', 2) AS INTEGER))
                         - (CAST(split_part(split_part(s, '-', 1), ':', 1) AS INTEGER) * 60 + CAST(split_part(split_part(s, '-', 1), ':', 2) AS INTEGER)) END AS diff
  FROM d
)
SELECT business_id, sum(CASE WHEN ok THEN CASE WHEN diff > 0 THEN diff ELSE diff + 1440 END ELSE 0 END) / 60.0 AS weekly_hours,
       CAST(count(*) FILTER (WHERE ok) AS INTEGER) AS open_days, CAST(count(*) FILTER (WHERE NOT ok) AS INTEGER) AS unparsed_days
FROM m GROUP BY rid, business_id
