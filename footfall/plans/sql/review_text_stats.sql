WITH
@staged_review
s AS (SELECT stars, length(text) AS chars, length(list_filter(string_split_regex(text, '\s+'), lambda t: t <> '')) AS words FROM staged_review)
SELECT stars, count(*) AS reviews, avg(chars) AS avg_chars, avg(words) AS avg_words, CAST(max(chars) AS BIGINT) AS max_chars
FROM s GROUP BY 1
