SELECT e."partition", e."offset", e.arrival, e.user_id, e.movie_id, e.v AS value, e.event_time, e.event_type
FROM ev_class e WHERE e.reason IS NULL
QUALIFY row_number() OVER (PARTITION BY e.value_text ORDER BY e.arrival, e."partition", e."offset") = 1
