SELECT user_id, business_id, text, date, compliment_count, count(*) AS occurrences
FROM tip GROUP BY ALL HAVING count(*) > 1
