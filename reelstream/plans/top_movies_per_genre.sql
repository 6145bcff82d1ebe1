WITH per_movie AS (SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM keyed_ratings GROUP BY movie_id),
     g AS (SELECT p.movie_id, p.n_ratings, p.avg_rating, c.title, unnest(c.genres) AS genre
           FROM per_movie p JOIN catalogue c USING (movie_id) WHERE p.n_ratings >= 20)
SELECT genre, CAST(rk AS INTEGER) AS rank, movie_id, title, n_ratings, avg_rating FROM (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY avg_rating DESC, n_ratings DESC, movie_id) AS rk FROM g)
WHERE rk <= 10
