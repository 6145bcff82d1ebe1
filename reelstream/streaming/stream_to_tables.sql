SELECT user_id, movie_id, CAST(value AS FLOAT) AS rating, event_time AS "timestamp"
FROM decoded_events WHERE event_type = 'rate'
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY event_time DESC, CAST(value AS FLOAT) DESC) = 1
