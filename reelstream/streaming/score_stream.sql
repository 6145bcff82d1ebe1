WITH ids AS (
  SELECT CASE WHEN regexp_full_match(trim(u, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]+')
              THEN TRY_CAST(trim(u, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) END AS uid,
         CASE WHEN regexp_full_match(trim(m, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]+')
              THEN TRY_CAST(trim(m, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) END AS mid
  FROM ev_fields WHERE coalesce(is_obj, false)
)
SELECT CAST(ids.uid AS INTEGER) AS user_id, CAST(ids.mid AS INTEGER) AS movie_id,
       CAST(list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[]) AS FLOAT) AS prediction, c.title, c.genres
FROM ids JOIN user_factors u ON u.id = ids.uid JOIN item_factors i ON i.id = ids.mid
JOIN catalogue c ON c.movie_id = ids.mid
WHERE ids.uid BETWEEN 1 AND 2147483647 AND ids.mid BETWEEN 1 AND 2147483647
