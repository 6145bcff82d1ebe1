WITH likes AS (SELECT user_id, movie_id FROM keyed_ratings WHERE rating >= 4),
fans AS (SELECT movie_id, count(*) AS n FROM likes GROUP BY movie_id),
pairs AS (SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS n_both
          FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL HAVING count(*) >= 2),
scored AS (SELECT p.*, n_both / (f.n + g.n - n_both) AS similarity
           FROM pairs p JOIN fans f ON f.movie_id = p.movie_id JOIN fans g ON g.movie_id = p.other_movie_id)
SELECT movie_id, CAST(row_number() OVER w AS INTEGER) AS rank, other_movie_id, n_both, similarity FROM scored
WINDOW w AS (PARTITION BY movie_id ORDER BY similarity DESC, n_both DESC, other_movie_id) QUALIFY rank <= 10
