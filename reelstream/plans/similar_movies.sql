WITH v AS (SELECT id, features::DOUBLE[] AS f, sqrt(list_dot_product(features::DOUBLE[], features::DOUBLE[])) AS nrm
           FROM item_factors WHERE list_dot_product(features::DOUBLE[], features::DOUBLE[]) > 0)
SELECT movie_id, CAST(rk AS INTEGER) AS rank, other_movie_id, cosine FROM (
  SELECT a.id AS movie_id, b.id AS other_movie_id, list_dot_product(a.f, b.f) / (a.nrm * b.nrm) AS cosine,
         row_number() OVER (PARTITION BY a.id ORDER BY list_dot_product(a.f, b.f) / (a.nrm * b.nrm) DESC, b.id) AS rk
  FROM v a JOIN v b ON a.id <> b.id)
WHERE rk <= 10
