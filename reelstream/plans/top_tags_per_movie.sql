WITH n AS (SELECT DISTINCT movie_id, trim(lower(nfc_normalize(tag)), chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS norm_tag, user_id FROM keyed_tags),
     c AS (SELECT movie_id, norm_tag, count(*) AS n_users FROM n WHERE norm_tag <> '' GROUP BY movie_id, norm_tag)
SELECT movie_id, CAST(rk AS INTEGER) AS rank, norm_tag, n_users FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY n_users DESC, norm_tag COLLATE "binary") AS rk FROM c)
WHERE rk <= 5
