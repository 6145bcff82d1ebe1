SELECT DISTINCT 'user' AS kind, user_id AS id FROM keyed_ratings
UNION ALL
SELECT DISTINCT 'movie' AS kind, movie_id AS id FROM keyed_ratings
