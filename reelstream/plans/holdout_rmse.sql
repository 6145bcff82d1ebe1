WITH t AS (SELECT h.rating, CAST(list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[]) AS FLOAT) AS p
           FROM hash_split h LEFT JOIN user_factors u ON u.id = h.user_id LEFT JOIN item_factors i ON i.id = h.movie_id
           WHERE NOT h.is_train)
SELECT count(*) AS test_rows, count(p) AS scored_rows, sqrt(avg(power(p::DOUBLE - rating::DOUBLE, 2))) AS rmse FROM t
