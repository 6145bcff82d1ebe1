WITH j AS (SELECT r.rating, make_timestamp((epoch_us(r."timestamp") // 86400000000) * 86400000000) AS ws,
                  unnest(c.genres) AS genre
           FROM keyed_ratings r JOIN catalogue c USING (movie_id))
SELECT ws AS window_start, ws + INTERVAL 1 DAY AS window_end, genre, avg(rating) AS avg_rating, count(*) AS n_ratings
FROM j GROUP BY ws, genre
