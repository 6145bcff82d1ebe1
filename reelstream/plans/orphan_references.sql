SELECT 'ratings' AS source, movie_id, count(*) AS n_rows FROM keyed_ratings
WHERE movie_id NOT IN (SELECT movie_id FROM catalogue) GROUP BY movie_id
UNION ALL
SELECT 'tags' AS source, movie_id, count(*) AS n_rows FROM keyed_tags
WHERE movie_id NOT IN (SELECT movie_id FROM catalogue) GROUP BY movie_id
