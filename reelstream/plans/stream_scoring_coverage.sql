WITH ids AS (
  SELECT arrival, reason_ok,
         CASE WHEN reason_ok THEN uid END AS uid, CASE WHEN reason_ok THEN mid END AS mid FROM (
    SELECT arrival, uid, mid,
           coalesce(coalesce(is_obj, false) AND uid BETWEEN 1 AND 2147483647 AND mid BETWEEN 1 AND 2147483647, false) AS reason_ok
    FROM (SELECT arrival, is_obj,
            CASE WHEN regexp_full_match(trim(u, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]+')
                 THEN TRY_CAST(trim(u, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) END AS uid,
            CASE WHEN regexp_full_match(trim(m, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]+')
                 THEN TRY_CAST(trim(m, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) END AS mid
          FROM ev_fields))
),
flags AS (
  SELECT ids.arrival, ids.reason_ok,
         (u.id IS NULL OR i.id IS NULL) AS is_cold, c.movie_id IS NULL AS no_cat
  FROM ids LEFT JOIN user_factors u ON u.id = ids.uid LEFT JOIN item_factors i ON i.id = ids.mid
  LEFT JOIN catalogue c ON c.movie_id = ids.mid
)
SELECT CAST(arrival AS DATE) AS "day", count(*) AS n_records, count(*) FILTER (WHERE NOT reason_ok) AS n_rejected,
       count(*) FILTER (WHERE reason_ok AND is_cold) AS n_cold,
       count(*) FILTER (WHERE reason_ok AND NOT is_cold AND no_cat) AS n_uncatalogued,
       count(*) FILTER (WHERE reason_ok AND NOT is_cold AND NOT no_cat) AS n_scored
FROM flags GROUP BY 1
