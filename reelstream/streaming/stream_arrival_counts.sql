SELECT make_timestamp((epoch_us(arrival) // 600000000) * 600000000) AS window_start,
       CASE WHEN reason IS NULL THEN event_type ELSE 'rejected' END AS kind, count(*) AS n_records
FROM ev_class GROUP BY 1, 2
