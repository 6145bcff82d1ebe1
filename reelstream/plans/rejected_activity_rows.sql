SELECT 'ratings' AS source, userId AS user_text, movieId AS movie_text, rating_text AS value_text, time_text, reason
FROM r_reason WHERE reason IS NOT NULL
UNION ALL
SELECT 'tags' AS source, userId, movieId, tag, time_text, reason FROM t_reason WHERE reason IS NOT NULL
