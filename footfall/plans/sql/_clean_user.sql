clean_user AS (
  SELECT lower(user_id) AS user_id,
         CASE WHEN name IS NULL OR name = 'None' THEN 'NA' ELSE name END AS name,
         review_count,
         CASE WHEN member_since IS NULL OR member_since = 'None' THEN 'NA' ELSE member_since END AS member_since,
         CASE WHEN friends IS NULL OR friends = 'None' THEN 'NA' ELSE friends END AS friends,
         CASE WHEN elite IS NULL OR elite = 'None' THEN 'NA' ELSE elite END AS elite,
         useful, funny, cool, fans, average_stars,
         compliment_hot, compliment_more, compliment_profile, compliment_cute, compliment_list, compliment_note,
         compliment_plain, compliment_cool, compliment_funny, compliment_writer, compliment_photos
  FROM (SELECT DISTINCT * FROM visitor) d
)
