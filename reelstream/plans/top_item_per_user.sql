SELECT b.user_id, b.movie_id, b.score, c.title FROM (
  SELECT u.id AS user_id, i.id AS movie_id, list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[]) AS score,
         row_number() OVER (PARTITION BY u.id ORDER BY list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[]) DESC, i.id) AS rk
  FROM user_factors u CROSS JOIN item_factors i) b
LEFT JOIN catalogue c ON c.movie_id = b.movie_id
WHERE b.rk = 1
