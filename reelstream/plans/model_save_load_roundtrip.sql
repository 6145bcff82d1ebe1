SELECT r.user_id, r.movie_id, CAST(list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[]) AS FLOAT) AS prediction
FROM keyed_ratings r JOIN user_factors u ON u.id = r.user_id JOIN item_factors i ON i.id = r.movie_id
