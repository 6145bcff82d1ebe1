SELECT t.user_id, t.movie_id, t.tag, CAST(list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[]) AS FLOAT) AS prediction,
       c.title
FROM keyed_tags t JOIN user_factors u ON u.id = t.user_id JOIN item_factors i ON i.id = t.movie_id
JOIN catalogue c ON c.movie_id = t.movie_id
