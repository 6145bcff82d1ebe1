SELECT user_id, CAST(rk AS INTEGER) AS rank, movie_id, CAST(s AS FLOAT) AS score FROM (
  SELECT u.id AS user_id, i.id AS movie_id, list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[]) AS s,
         row_number() OVER (PARTITION BY u.id ORDER BY list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[]) DESC, i.id) AS rk
  FROM user_factors u CROSS JOIN item_factors i)
WHERE rk <= 10
