WITH u AS (SELECT DISTINCT * FROM visitor WHERE user_id IS NOT NULL),
nodes AS (SELECT DISTINCT lower(user_id) AS user_id FROM u),
l AS (SELECT lower(user_id) AS user_id, lower(regexp_replace(unnest(string_split(friends, ',')), '^\s+|\s+$', '', 'g')) AS friend,
             regexp_replace(unnest(string_split(friends, ',')), '^\s+|\s+$', '', 'g') AS raw_piece FROM u),
l2 AS (SELECT user_id, friend FROM l WHERE raw_piece <> '' AND raw_piece <> 'None'),
cnt AS (SELECT user_id, count(*) AS listed FROM l2 GROUP BY 1),
e AS (SELECT DISTINCT user_id, friend FROM l2 WHERE friend <> user_id),
k AS (SELECT e.* FROM e WHERE friend IN (SELECT user_id FROM nodes)),
m AS (SELECT k.* FROM k WHERE EXISTS (SELECT 1 FROM k k2 WHERE k2.user_id = k.friend AND k2.friend = k.user_id))
SELECT n.user_id, coalesce(cnt.listed, 0) AS listed,
       coalesce((SELECT count(*) FROM e WHERE e.user_id = n.user_id), 0) AS distinct_friends,
       coalesce((SELECT count(*) FROM k WHERE k.user_id = n.user_id), 0) AS known,
       coalesce((SELECT count(*) FROM m WHERE m.user_id = n.user_id), 0) AS mutual
FROM nodes n LEFT JOIN cnt USING (user_id)
