WITH p AS (SELECT user_id, movie_id, prediction, arrival AS updated_at FROM pred_decoded
           WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY arrival DESC, "offset" DESC) = 1),
     r AS (SELECT user_id, movie_id, CAST(value AS FLOAT) AS rating, event_time FROM decoded_events WHERE event_type = 'rate'
           QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY event_time DESC, CAST(value AS FLOAT) DESC) = 1)
SELECT CAST(p.updated_at AS DATE) AS "day", count(*) AS n_pairs, avg(p.prediction::DOUBLE - r.rating::DOUBLE) AS mean_error,
       sqrt(avg(power(p.prediction::DOUBLE - r.rating::DOUBLE, 2))) AS rmse
FROM p JOIN r ON p.user_id = r.user_id AND p.movie_id = r.movie_id AND r.event_time >= p.updated_at
GROUP BY 1
