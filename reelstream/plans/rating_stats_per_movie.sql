SELECT r.movie_id, c.title, count(*) AS n_ratings, avg(r.rating) AS avg_rating, stddev_samp(r.rating) AS stddev_rating,
       min(r."timestamp") AS first_time, max(r."timestamp") AS last_time
FROM keyed_ratings r LEFT JOIN catalogue c USING (movie_id)
GROUP BY r.movie_id, c.title
