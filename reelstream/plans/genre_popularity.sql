SELECT genre, count(*) AS n_ratings, avg(rating) AS avg_rating, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies
FROM (SELECT r.user_id, r.movie_id, r.rating, unnest(c.genres) AS genre FROM keyed_ratings r JOIN catalogue c USING (movie_id))
GROUP BY genre
