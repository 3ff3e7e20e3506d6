SELECT 'business' AS table_name, 'business_id' AS column_name, count(*) FILTER (WHERE "business_id" IS NULL) AS null_count, count(*) AS rows FROM business
UNION ALL
SELECT 'business' AS table_name, 'name' AS column_name, count(*) FILTER (WHERE "name" IS NULL) AS null_count, count(*) AS rows FROM business
UNION ALL
SELECT 'business' AS table_name, 'address' AS column_name, count(*) FILTER (WHERE "address" IS NULL) AS null_count, count(*) AS rows FROM business
UNION ALL
SELECT 'business' AS table_name, 'city' AS column_name, count(*) FILTER (WHERE "city" IS NULL) AS null_count, count(*) AS rows FROM business
UNION ALL
SELECT 'business' AS table_name, 'state' AS column_name, count(*) FILTER (WHERE "state" IS NULL) AS null_count, count(*) AS rows FROM business
UNION ALL
SELECT 'business' AS table_name, 'postal_code' AS column_name, count(*) FILTER (WHERE "postal_code" IS NULL) AS null_count, count(*) AS rows FROM business
UNION ALL
SELECT 'business' AS table_name, 'latitude' AS column_name, count(*) FILTER (WHERE "latitude" IS NULL) AS null_count, count(*) AS rows FROM business
UNION ALL
SELECT 'business' AS table_name, 'longitude' AS column_name, count(*) FILTER (WHERE "longitude" IS NULL) AS null_count, count(*) AS rows FROM business
UNION ALL
SELECT 'business' AS table_name, 'stars' AS column_name, count(*) FILTER (WHERE "stars" IS NULL) AS null_count, count(*) AS rows FROM business
UNION ALL
SELECT 'business' AS table_name, 'review_count' AS column_name, count(*) FILTER (WHERE "review_count" IS NULL) AS null_count, count(*) AS rows FROM business
UNION ALL
SELECT 'business' AS table_name, 'is_open' AS column_name, count(*) FILTER (WHERE "is_open" IS NULL) AS null_count, count(*) AS rows FROM business
UNION ALL
SELECT 'business' AS table_name, 'categories' AS column_name, count(*) FILTER (WHERE "categories" IS NULL) AS null_count, count(*) AS rows FROM business
UNION ALL
SELECT 'business' AS table_name, 'attributes' AS column_name, count(*) FILTER (WHERE "attributes" IS NULL) AS null_count, count(*) AS rows FROM business
UNION ALL
SELECT 'business' AS table_name, 'hours' AS column_name, count(*) FILTER (WHERE "hours" IS NULL) AS null_count, count(*) AS rows FROM business
UNION ALL
SELECT 'checkin' AS table_name, 'business_id' AS column_name, count(*) FILTER (WHERE "business_id" IS NULL) AS null_count, count(*) AS rows FROM checkin
UNION ALL
SELECT 'checkin' AS table_name, 'date' AS column_name, count(*) FILTER (WHERE "date" IS NULL) AS null_count, count(*) AS rows FROM checkin
UNION ALL
SELECT 'review' AS table_name, 'review_id' AS column_name, count(*) FILTER (WHERE "review_id" IS NULL) AS null_count, count(*) AS rows FROM review
UNION ALL
SELECT 'review' AS table_name, 'user_id' AS column_name, count(*) FILTER (WHERE "user_id" IS NULL) AS null_count, count(*) AS rows FROM review
UNION ALL
SELECT 'review' AS table_name, 'business_id' AS column_name, count(*) FILTER (WHERE "business_id" IS NULL) AS null_count, count(*) AS rows FROM review
UNION ALL
SELECT 'review' AS table_name, 'stars' AS column_name, count(*) FILTER (WHERE "stars" IS NULL) AS null_count, count(*) AS rows FROM review
UNION ALL
SELECT 'review' AS table_name, 'useful' AS column_name, count(*) FILTER (WHERE "useful" IS NULL) AS null_count, count(*) AS rows FROM review
UNION ALL
SELECT 'review' AS table_name, 'funny' AS column_name, count(*) FILTER (WHERE "funny" IS NULL) AS null_count, count(*) AS rows FROM review
UNION ALL
SELECT 'review' AS table_name, 'cool' AS column_name, count(*) FILTER (WHERE "cool" IS NULL) AS null_count, count(*) AS rows FROM review
UNION ALL
SELECT 'review' AS table_name, 'text' AS column_name, count(*) FILTER (WHERE "text" IS NULL) AS null_count, count(*) AS rows FROM review
UNION ALL
SELECT 'review' AS table_name, 'date' AS column_name, count(*) FILTER (WHERE "date" IS NULL) AS null_count, count(*) AS rows FROM review
UNION ALL
SELECT 'visitor' AS table_name, 'user_id' AS column_name, count(*) FILTER (WHERE "user_id" IS NULL) AS null_count, count(*) AS rows FROM visitor
UNION ALL
SELECT 'visitor' AS table_name, 'name' AS column_name, count(*) FILTER (WHERE "name" IS NULL) AS null_count, count(*) AS rows FROM visitor
UNION ALL
SELECT 'visitor' AS table_name, 'review_count' AS column_name, count(*) FILTER (WHERE "review_count" IS NULL) AS null_count, count(*) AS rows FROM visitor
UNION ALL
SELECT 'visitor' AS table_name, 'member_since' AS column_name, count(*) FILTER (WHERE "member_since" IS NULL) AS null_count, count(*) AS rows FROM visitor
UNION ALL
SELECT 'visitor' AS table_name, 'friends' AS column_name, count(*) FILTER (WHERE "friends" IS NULL) AS null_count, count(*) AS rows FROM visitor
UNION ALL
SELECT 'visitor' AS table_name, 'elite' AS column_name, count(*) FILTER (WHERE "elite" IS NULL) AS null_count, count(*) AS rows FROM visitor
UNION ALL
SELECT 'visitor' AS table_name, 'useful' AS column_name, count(*) FILTER (WHERE "useful" IS NULL) AS null_count, count(*) AS rows FROM visitor
UNION ALL
SELECT 'visitor' AS table_name, 'funny' AS column_name, count(*) FILTER (WHERE "funny" IS NULL) AS null_count, count(*) AS rows FROM visitor
UNION ALL
SELECT 'visitor' AS table_name, 'cool' AS column_name, count(*) FILTER (WHERE "cool" IS NULL) AS null_count, count(*) AS rows FROM visitor
UNION ALL
SELECT 'visitor' AS table_name, 'fans' AS column_name, count(*) FILTER (WHERE "fans" IS NULL) AS null_count, count(*) AS rows FROM visitor
UNION ALL
SELECT 'visitor' AS table_name, 'average_stars' AS column_name, count(*) FILTER (WHERE "average_stars" IS NULL) AS null_count, count(*) AS rows FROM visitor
UNION ALL
SELECT 'visitor' AS table_name, 'compliment_hot' AS column_name, count(*) FILTER (WHERE "compliment_hot" IS NULL) AS null_count, count(*) AS rows FROM visitor
UNION ALL
SELECT 'visitor' AS table_name, 'compliment_more' AS column_name, count(*) FILTER (WHERE "compliment_more" IS NULL) AS null_count, count(*) AS rows FROM visitor
UNION ALL
SELECT 'visitor' AS table_name, 'compliment_profile' AS column_name, count(*) FILTER (WHERE "compliment_profile" IS NULL) AS null_count, count(*) AS rows FROM visitor
UNION ALL
SELECT 'visitor' AS table_name, 'compliment_cute' AS column_name, count(*) FILTER (WHERE "compliment_cute" IS NULL) AS null_count, count(*) AS rows FROM visitor
UNION ALL
SELECT 'visitor' AS table_name, 'compliment_list' AS column_name, count(*) FILTER (WHERE "compliment_list" IS NULL) AS null_count, count(*) AS rows FROM visitor
UNION ALL
SELECT 'visitor' AS table_name, 'compliment_note' AS column_name, count(*) FILTER (WHERE "compliment_note" IS NULL) AS null_count, count(*) AS rows FROM visitor
UNION ALL
SELECT 'visitor' AS table_name, 'compliment_plain' AS column_name, count(*) FILTER (WHERE "compliment_plain" IS NULL) AS null_count, count(*) AS rows FROM visitor
UNION ALL
SELECT 'visitor' AS table_name, 'compliment_cool' AS column_name, count(*) FILTER (WHERE "compliment_cool" IS NULL) AS null_count, count(*) AS rows FROM visitor
UNION ALL
SELECT 'visitor' AS table_name, 'compliment_funny' AS column_name, count(*) FILTER (WHERE "compliment_funny" IS NULL) AS null_count, count(*) AS rows FROM visitor
UNION ALL
SELECT 'visitor' AS table_name, 'compliment_writer' AS column_name, count(*) FILTER (WHERE "compliment_writer" IS NULL) AS null_count, count(*) AS rows FROM visitor
UNION ALL
SELECT 'visitor' AS table_name, 'compliment_photos' AS column_name, count(*) FILTER (WHERE "compliment_photos" IS NULL) AS null_count, count(*) AS rows FROM visitor
UNION ALL
SELECT 'tip' AS table_name, 'user_id' AS column_name, count(*) FILTER (WHERE "user_id" IS NULL) AS null_count, count(*) AS rows FROM tip
UNION ALL
SELECT 'tip' AS table_name, 'business_id' AS column_name, count(*) FILTER (WHERE "business_id" IS NULL) AS null_count, count(*) AS rows FROM tip
UNION ALL
SELECT 'tip' AS table_name, 'text' AS column_name, count(*) FILTER (WHERE "text" IS NULL) AS null_count, count(*) AS rows FROM tip
UNION ALL
SELECT 'tip' AS table_name, 'date' AS column_name, count(*) FILTER (WHERE "date" IS NULL) AS null_count, count(*) AS rows FROM tip
UNION ALL
SELECT 'tip' AS table_name, 'compliment_count' AS column_name, count(*) FILTER (WHERE "compliment_count" IS NULL) AS null_count, count(*) AS rows FROM tip
UNION ALL
SELECT 'business_json' AS table_name, 'line_id' AS column_name, count(*) FILTER (WHERE "line_id" IS NULL) AS null_count, count(*) AS rows FROM business_json
UNION ALL
SELECT 'business_json' AS table_name, 'line' AS column_name, count(*) FILTER (WHERE "line" IS NULL) AS null_count, count(*) AS rows FROM business_json
