WITH
b AS (
  SELECT (address IS NOT NULL) AS c1, (name IS NOT NULL) AS c2, (postal_code IS NOT NULL) AS c3,
         (business_id IS NOT NULL) AS c4, (city IS NOT NULL) AS c5, (state IS NOT NULL) AS c6,
         (try_cast(is_open AS INTEGER) IS NOT NULL) AS c7, (try_cast(review_count AS INTEGER) IS NOT NULL) AS c8,
         (stars IS NOT NULL) AS c9, (latitude IS NOT NULL) AS c10, (longitude IS NOT NULL) AS c11
  FROM business
),
r AS (
  SELECT (review_id IS NOT NULL) AS c1, (user_id IS NOT NULL) AS c2, (business_id IS NOT NULL) AS c3, (text IS NOT NULL) AS c4,
         (try_cast(trunc(stars) AS INTEGER) IS NOT NULL) AS c5, (try_cast(useful AS INTEGER) IS NOT NULL) AS c6,
         (try_cast(funny AS INTEGER) IS NOT NULL) AS c7, (try_cast(cool AS INTEGER) IS NOT NULL) AS c8,
         (try_cast(nullif(regexp_extract(date, '^\s*(\d{4}-\d{2}-\d{2})', 1), '') AS DATE) IS NOT NULL) AS c9
  FROM (SELECT DISTINCT * FROM review) d
),
u AS (
  SELECT (user_id IS NOT NULL) AS c1, (name IS NOT NULL) AS c2,
         (try_cast(nullif(regexp_extract(member_since, '^\s*(\d{4}-\d{2}-\d{2})', 1), '') AS DATE) IS NOT NULL) AS c3,
         (average_stars IS NOT NULL) AS c4,
         (try_cast(review_count AS INTEGER) IS NOT NULL) AS c5, (try_cast(useful AS INTEGER) IS NOT NULL) AS c6,
         (try_cast(funny AS INTEGER) IS NOT NULL) AS c7, (try_cast(cool AS INTEGER) IS NOT NULL) AS c8,
         (try_cast(fans AS INTEGER) IS NOT NULL) AS c9, (try_cast(compliment_hot AS INTEGER) IS NOT NULL) AS c10,
         (try_cast(compliment_more AS INTEGER) IS NOT NULL) AS c11, (try_cast(compliment_profile AS INTEGER) IS NOT NULL) AS c12,
         (try_cast(compliment_cute AS INTEGER) IS NOT NULL) AS c13, (try_cast(compliment_list AS INTEGER) IS NOT NULL) AS c14,
         (try_cast(compliment_plain AS INTEGER) IS NOT NULL) AS c15, (try_cast(compliment_cool AS INTEGER) IS NOT NULL) AS c16,
         (try_cast(compliment_funny AS INTEGER) IS NOT NULL) AS c17, (try_cast(compliment_writer AS INTEGER) IS NOT NULL) AS c18,
         (try_cast(compliment_photos AS INTEGER) IS NOT NULL) AS c19
  FROM (SELECT DISTINCT * FROM visitor) d
),
t AS (
  SELECT (text IS NOT NULL) AS c1, (business_id IS NOT NULL) AS c2, (user_id IS NOT NULL) AS c3,
         (try_cast(nullif(regexp_extract(date, '^\s*(\d{4}-\d{2}-\d{2})', 1), '') AS DATE) IS NOT NULL) AS c4,
         (try_cast(compliment_count AS INTEGER) IS NOT NULL) AS c5
  FROM (SELECT DISTINCT * FROM tip) d
),
counts AS (
  SELECT 'business' AS entity, count(*) AS rows,
         count(*) FILTER (WHERE c1 AND c2 AND c3 AND c4 AND c5 AND c6 AND c7 AND c8 AND c9 AND c10 AND c11) AS conforming,
         count(*) FILTER (WHERE NOT (c1 OR c2 OR c3 OR c4 OR c5 OR c6 OR c7 OR c8 OR c9 OR c10 OR c11)) AS bad_all
  FROM b
  UNION ALL
  SELECT 'review', count(*),
         count(*) FILTER (WHERE c1 AND c2 AND c3 AND c4 AND c5 AND c6 AND c7 AND c8 AND c9),
         count(*) FILTER (WHERE NOT (c1 OR c2 OR c3 OR c4 OR c5 OR c6 OR c7 OR c8 OR c9))
  FROM r
  UNION ALL
  SELECT 'user', count(*),
         count(*) FILTER (WHERE c1 AND c2 AND c3 AND c4 AND c5 AND c6 AND c7 AND c8 AND c9 AND c10 AND c11 AND c12
                          AND c13 AND c14 AND c15 AND c16 AND c17 AND c18 AND c19),
         count(*) FILTER (WHERE NOT (c1 OR c2 OR c3 OR c4 OR c5 OR c6 OR c7 OR c8 OR c9 OR c10 OR c11 OR c12
                          OR c13 OR c14 OR c15 OR c16 OR c17 OR c18 OR c19))
  FROM u
  UNION ALL
  SELECT 'tip', count(*),
         count(*) FILTER (WHERE c1 AND c2 AND c3 AND c4 AND c5),
         count(*) FILTER (WHERE NOT (c1 OR c2 OR c3 OR c4 OR c5))
  FROM t
)
SELECT entity, rows, conforming, bad_all, rows - conforming AS bad_any, conforming = rows AS passes FROM counts
