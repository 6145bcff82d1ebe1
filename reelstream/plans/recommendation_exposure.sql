WITH lists AS (
  SELECT movie_id, rk FROM (
    SELECT i.id AS movie_id,
           row_number() OVER (PARTITION BY u.id ORDER BY list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[]) DESC, i.id) AS rk
    FROM user_factors u CROSS JOIN item_factors i JOIN catalogue c ON c.movie_id = i.id)
  WHERE rk <= 10),
counted AS (
  SELECT c.movie_id, c.title, c.movie_id IN (SELECT id FROM item_factors) AS in_model,
         (SELECT count(*) FROM lists l WHERE l.movie_id = c.movie_id) AS n_lists,
         (SELECT count(*) FROM lists l WHERE l.movie_id = c.movie_id AND l.rk = 1) AS n_first,
         (SELECT count(*) FROM keyed_ratings r WHERE r.movie_id = c.movie_id) AS n_ratings
  FROM catalogue c)
SELECT *, n_lists / nullif(sum(n_lists) OVER (), 0) AS list_share, n_ratings / nullif(sum(n_ratings) OVER (), 0) AS rating_share
FROM counted
