WITH j AS (SELECT r.rating, epoch_us(r."timestamp") // 86400000000 AS d, unnest(c.genres) AS genre
           FROM keyed_ratings r JOIN catalogue c USING (movie_id)),
     w AS (SELECT make_timestamp((d - k) * 86400000000) AS ws, genre, rating FROM j, range(7) t(k))
SELECT ws AS window_start, ws + INTERVAL 7 DAY AS window_end, genre, avg(rating) AS avg_rating, count(*) AS n_ratings
FROM w GROUP BY ws, genre
