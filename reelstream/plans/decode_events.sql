SELECT "partition", "offset", arrival, user_id, movie_id, value, event_time, event_type FROM decoded_events
