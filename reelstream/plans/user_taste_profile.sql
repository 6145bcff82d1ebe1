WITH j AS (SELECT r.user_id, r.rating, unnest(c.genres) AS genre FROM keyed_ratings r JOIN catalogue c USING (movie_id)),
     o AS (SELECT user_id, avg(rating) AS user_avg FROM keyed_ratings GROUP BY user_id)
SELECT j.user_id, j.genre, count(*) AS n_ratings, avg(j.rating) AS avg_rating, avg(j.rating) - any_value(o.user_avg) AS lift
FROM j JOIN o USING (user_id) GROUP BY j.user_id, j.genre
