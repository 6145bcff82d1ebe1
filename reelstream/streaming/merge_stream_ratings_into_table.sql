SELECT user_id, movie_id, rating, "timestamp" FROM (
  SELECT user_id, movie_id, rating, "timestamp" FROM keyed_ratings
  UNION ALL
  SELECT user_id, movie_id, CAST(value AS FLOAT), event_time FROM decoded_events WHERE event_type = 'rate')
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY "timestamp" DESC, rating DESC) = 1
