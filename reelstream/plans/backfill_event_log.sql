WITH ev AS (
  SELECT userId AS u, movieId AS m, rating AS v, "timestamp" AS tt, 'rate' AS kind FROM ratings
  UNION ALL
  SELECT userId, movieId, tag, "timestamp", 'tag' FROM tags
),
secs AS (
  SELECT *, CASE WHEN regexp_full_match(trim(tt, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+')
                  AND TRY_CAST(trim(tt, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT)
                      BETWEEN -62135596800 AND 253402300799
                 THEN TRY_CAST(trim(tt, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) END AS s
  FROM ev
),
txt AS (
  SELECT *, strftime(make_timestamp(s * 1000000), '%Y-%m-%d %H:%M:%S') AS ts_text FROM secs
)
SELECT concat_ws('|', u, m, v, ts_text, kind) AS "key",
       '{' || concat_ws(',',
         CASE WHEN u IS NOT NULL THEN '"user_id":' || to_json(u) END,
         CASE WHEN m IS NOT NULL THEN '"movie_id":' || to_json(m) END,
         CASE WHEN v IS NOT NULL THEN '"value":' || to_json(v) END,
         CASE WHEN ts_text IS NOT NULL THEN '"timestamp":' || to_json(ts_text) END,
         '"event_type":' || to_json(kind)) || '}' AS "value",
       make_timestamp(s * 1000000) AS event_time
FROM txt
