SELECT user_id, count(*) FILTER (WHERE event_type = 'rate') AS n_rate, count(*) FILTER (WHERE event_type = 'tag') AS n_tag,
       max(event_time) AS last_event_time
FROM decoded_events GROUP BY user_id
