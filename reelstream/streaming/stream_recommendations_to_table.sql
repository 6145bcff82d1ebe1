SELECT user_id, movie_id, prediction, title, genres, arrival AS updated_at FROM pred_decoded
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY arrival DESC, "offset" DESC) = 1
