SELECT CAST(arrival AS DATE) AS arrival_day, event_type, count(*) AS n_late,
       max((epoch_us(arrival) - epoch_us(event_time)) // 1000000) AS max_delay_seconds
FROM decoded_events WHERE epoch_us(arrival) - epoch_us(event_time) > 3600000000
GROUP BY 1, 2
