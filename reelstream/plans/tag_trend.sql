WITH n AS (SELECT user_id, movie_id, CAST(date_trunc('month', "timestamp") AS DATE) AS month,
                  trim(lower(nfc_normalize(tag)), chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS norm_tag
           FROM keyed_tags),
     u AS (SELECT movie_id, month, norm_tag, count(*) AS n_uses, count(DISTINCT user_id) AS n_users
           FROM n WHERE norm_tag <> '' GROUP BY movie_id, month, norm_tag)
SELECT *, n_uses / sum(n_uses) OVER (PARTITION BY movie_id, month) AS share FROM u
