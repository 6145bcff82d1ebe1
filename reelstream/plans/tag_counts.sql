WITH n AS (SELECT user_id, movie_id, trim(lower(nfc_normalize(tag)), chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS norm_tag FROM keyed_tags)
SELECT norm_tag, count(*) AS n_uses, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies
FROM n WHERE norm_tag <> '' GROUP BY norm_tag
