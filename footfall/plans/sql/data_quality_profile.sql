SELECT 'business' AS table_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM business) d) AS distinct_rows,
       count(*) FILTER (WHERE business_id IS NULL) AS key_nulls, count(DISTINCT business_id) AS key_distinct,
       count(DISTINCT lower(business_id)) AS key_distinct_lowered, count(*) FILTER (WHERE length(business_id) > 22) AS overlong_keys,
       CAST(sum((CASE WHEN "business_id" = 'None' THEN 1 ELSE 0 END) + (CASE WHEN "name" = 'None' THEN 1 ELSE 0 END) + (CASE WHEN "address" = 'None' THEN 1 ELSE 0 END) + (CASE WHEN "city" = 'None' THEN 1 ELSE 0 END) + (CASE WHEN "state" = 'None' THEN 1 ELSE 0 END) + (CASE WHEN "postal_code" = 'None' THEN 1 ELSE 0 END) + (CASE WHEN "categories" = 'None' THEN 1 ELSE 0 END)) AS BIGINT) AS sentinel_cells, CAST(sum((CASE WHEN "business_id" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN "name" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN "address" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN "city" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN "state" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN "postal_code" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN "latitude" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN "longitude" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN "stars" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN "review_count" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN "is_open" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN "categories" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN "attributes" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN "hours" IS NULL THEN 1 ELSE 0 END)) AS BIGINT) AS null_cells
FROM business
UNION ALL
SELECT 'checkin' AS table_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM checkin) d) AS distinct_rows,
       count(*) FILTER (WHERE business_id IS NULL) AS key_nulls, count(DISTINCT business_id) AS key_distinct,
       count(DISTINCT lower(business_id)) AS key_distinct_lowered, count(*) FILTER (WHERE length(business_id) > 22) AS overlong_keys,
       CAST(sum((CASE WHEN "business_id" = 'None' THEN 1 ELSE 0 END) + (CASE WHEN "date" = 'None' THEN 1 ELSE 0 END)) AS BIGINT) AS sentinel_cells, CAST(sum((CASE WHEN "business_id" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN "date" IS NULL THEN 1 ELSE 0 END)) AS BIGINT) AS null_cells
FROM checkin
UNION ALL
SELECT 'review' AS table_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM review) d) AS distinct_rows,
       count(*) FILTER (WHERE review_id IS NULL) AS key_nulls, count(DISTINCT review_id) AS key_distinct,
       count(DISTINCT lower(review_id)) AS key_distinct_lowered, count(*) FILTER (WHERE length(review_id) > 22) AS overlong_keys,
       CAST(sum((CASE WHEN "review_id" = 'None' THEN 1 ELSE 0 END) + (CASE WHEN "user_id" = 'None' THEN 1 ELSE 0 END) + (CASE WHEN "business_id" = 'None' THEN 1 ELSE 0 END) + (CASE WHEN "text" = 'None' THEN 1 ELSE 0 END) + (CASE WHEN "date" = 'None' THEN 1 ELSE 0 END)) AS BIGINT) AS sentinel_cells, CAST(sum((CASE WHEN "review_id" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN "user_id" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN "business_id" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN "stars" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN "useful" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN "funny" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN "cool" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN "text" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN "date" IS NULL THEN 1 ELSE 0 END)) AS BIGINT) AS null_cells
FROM review
UNION ALL
SELECT 'visitor' AS table_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM visitor) d) AS distinct_rows,
       count(*) FILTER (WHERE user_id IS NULL) AS key_nulls, count(DISTINCT user_id) AS key_distinct,
       count(DISTINCT lower(user_id)) AS key_distinct_lowered, count(*) FILTER (WHERE length(user_id) > 22) AS overlong_keys,
       CAST(sum((CASE WHEN "user_id" = 'None' THEN 1 ELSE 0 END) + (CASE WHEN "name" = 'None' THEN 1 ELSE 0 END) + (CASE WHEN "member_since" = 'None' THEN 1 ELSE 0 END) + (CASE WHEN "friends" = 'None' THEN 1 ELSE 0 END) + (CASE WHEN "elite" = 'None' THEN 1 ELSE 0 END)) AS BIGINT) AS sentinel_cells, CAST(sum((CASE WHEN "user_id" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN "name" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN "review_count" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN "member_since" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN "friends" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN "elite" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN "useful" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN "funny" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN "cool" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN "fans" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN "average_stars" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN "compliment_hot" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN "compliment_more" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN "compliment_profile" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN "compliment_cute" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN "compliment_list" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN "compliment_note" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN "compliment_plain" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN "compliment_cool" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN "compliment_funny" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN "compliment_writer" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN "compliment_photos" IS NULL THEN 1 ELSE 0 END)) AS BIGINT) AS null_cells
FROM visitor
UNION ALL
SELECT 'tip' AS table_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM tip) d) AS distinct_rows,
       count(*) FILTER (WHERE user_id IS NULL) AS key_nulls, count(DISTINCT user_id) AS key_distinct,
       count(DISTINCT lower(user_id)) AS key_distinct_lowered, count(*) FILTER (WHERE length(user_id) > 22) AS overlong_keys,
       CAST(sum((CASE WHEN "user_id" = 'None' THEN 1 ELSE 0 END) + (CASE WHEN "business_id" = 'None' THEN 1 ELSE 0 END) + (CASE WHEN "text" = 'None' THEN 1 ELSE 0 END) + (CASE WHEN "date" = 'None' THEN 1 ELSE 0 END)) AS BIGINT) AS sentinel_cells, CAST(sum((CASE WHEN "user_id" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN "business_id" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN "text" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN "date" IS NULL THEN 1 ELSE 0 END) + (CASE WHEN "compliment_count" IS NULL THEN 1 ELSE 0 END)) AS BIGINT) AS null_cells
FROM tip
