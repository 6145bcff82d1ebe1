SELECT "partition", decode(key) AS key_text, decode(value) AS value_text, count(*) AS n_copies,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM activity_topic GROUP BY "partition", key, value HAVING count(*) >= 2
