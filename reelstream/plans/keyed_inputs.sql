-- Shared definitions for the DuckDB reference queries: the raw files validated,
-- typed and keyed exactly as the load jobs define them.
r_trim AS (
  SELECT userId, movieId, rating AS rating_text, "timestamp" AS time_text,
         trim(userId, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS tu,
         trim(movieId, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS tm,
         trim(rating, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS tr,
         trim("timestamp", chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS tt
  FROM ratings
),
r_class AS (
  SELECT *,
    CASE WHEN regexp_full_match(tu, '[0-9]+') AND TRY_CAST(tu AS BIGINT) >= 1 THEN TRY_CAST(tu AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(tm, '[0-9]+') AND TRY_CAST(tm AS BIGINT) >= 1 THEN TRY_CAST(tm AS BIGINT) END AS movie_id,
    CASE WHEN tr IN ('0.5','1.0','1.5','2.0','2.5','3.0','3.5','4.0','4.5','5.0') THEN CAST(tr AS FLOAT) END AS rating,
    CASE WHEN regexp_full_match(tt, '[0-9]+') AND TRY_CAST(tt AS BIGINT) <= 253402300799 THEN TRY_CAST(tt AS BIGINT) END AS secs
  FROM r_trim
),
r_reason AS (
  SELECT *, CASE WHEN user_id IS NULL THEN 'bad_user_id' WHEN movie_id IS NULL THEN 'bad_movie_id'
                 WHEN rating IS NULL THEN 'bad_value' WHEN secs IS NULL THEN 'bad_timestamp' END AS reason
  FROM r_class
),
keyed_ratings AS (
  SELECT user_id, movie_id, rating, make_timestamp(secs * 1000000) AS "timestamp"
  FROM r_reason WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY secs DESC, rating DESC) = 1
),
t_trim AS (
  SELECT userId, movieId, tag, "timestamp" AS time_text,
         trim(userId, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS tu,
         trim(movieId, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS tm,
         trim("timestamp", chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS tt
  FROM tags
),
t_reason AS (
  SELECT *, CASE WHEN user_id IS NULL THEN 'bad_user_id' WHEN movie_id IS NULL THEN 'bad_movie_id'
                 WHEN tag IS NULL THEN 'bad_value' WHEN secs IS NULL THEN 'bad_timestamp' END AS reason
  FROM (SELECT *,
    CASE WHEN regexp_full_match(tu, '[0-9]+') AND TRY_CAST(tu AS BIGINT) >= 1 THEN TRY_CAST(tu AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(tm, '[0-9]+') AND TRY_CAST(tm AS BIGINT) >= 1 THEN TRY_CAST(tm AS BIGINT) END AS movie_id,
    CASE WHEN regexp_full_match(tt, '[0-9]+') AND TRY_CAST(tt AS BIGINT) <= 253402300799 THEN TRY_CAST(tt AS BIGINT) END AS secs
  FROM t_trim)
),
keyed_tags AS (
  SELECT user_id, movie_id, tag, make_timestamp(max(secs) * 1000000) AS "timestamp"
  FROM t_reason WHERE reason IS NULL GROUP BY user_id, movie_id, tag
),
catalogue AS (
  SELECT movie_id, any_value(title) AS title, any_value(genres) AS genres FROM (
    SELECT CASE WHEN regexp_full_match(trim(movieId, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]+')
                 AND TRY_CAST(trim(movieId, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) >= 1
                THEN TRY_CAST(trim(movieId, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) END AS movie_id,
           title,
           list_sort(list_distinct(list_filter(string_split(coalesce(genres, ''), '|'), lambda g: g <> ''))) AS genres
    FROM movies) m
  WHERE movie_id IS NOT NULL GROUP BY movie_id
),
typed_links_t AS (
  SELECT movie_id, any_value(imdb_id) AS imdb_id, any_value(tmdb_id) AS tmdb_id FROM (
    SELECT
      CASE WHEN regexp_full_match(trim(movieId, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]+')
            AND TRY_CAST(trim(movieId, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) >= 1
           THEN TRY_CAST(trim(movieId, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) END AS movie_id,
      CASE WHEN regexp_full_match(trim(imdbId, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]+')
            AND TRY_CAST(trim(imdbId, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) >= 1
           THEN TRY_CAST(trim(imdbId, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) END AS imdb_id,
      CASE WHEN regexp_full_match(trim(tmdbId, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]+')
            AND TRY_CAST(trim(tmdbId, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) >= 1
           THEN TRY_CAST(trim(tmdbId, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) END AS tmdb_id
    FROM links) l
  WHERE movie_id IS NOT NULL AND imdb_id IS NOT NULL GROUP BY movie_id
),
hash_split AS (
  SELECT *, (('0x' || substr(md5('42|' || user_id || '|' || movie_id), 1, 8))::BIGINT % 100) < 80 AS is_train
  FROM keyed_ratings
),
ev_raw AS (
  SELECT *, CASE WHEN json_valid(value_text) THEN value_text END AS j
  FROM (SELECT "partition", "offset", timezone('UTC', "timestamp") AS arrival, decode(value) AS value_text
        FROM activity_topic)
),
ev_fields AS (
  SELECT *,
    coalesce(json_type(j) = 'OBJECT', false) AS is_obj,
    json_extract_string(j, '$.user_id') AS u,
    json_extract_string(j, '$.movie_id') AS m,
    json_extract_string(j, '$.value') AS v,
    json_extract_string(j, '$.timestamp') AS ts_text,
    json_extract_string(j, '$.event_type') AS event_type
  FROM ev_raw
),
ev_typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(u, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]+')
          AND TRY_CAST(trim(u, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) >= 1
         THEN TRY_CAST(trim(u, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(trim(m, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]+')
          AND TRY_CAST(trim(m, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) >= 1
         THEN TRY_CAST(trim(m, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) END AS movie_id,
    CASE WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_STRPTIME(ts_text, '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM ev_fields
),
ev_class AS (
  SELECT *, CASE WHEN NOT coalesce(is_obj, false) THEN 'bad_json'
                 WHEN user_id IS NULL THEN 'bad_user_id'
                 WHEN movie_id IS NULL THEN 'bad_movie_id'
                 WHEN event_time IS NULL THEN 'bad_timestamp'
                 WHEN event_type IS NULL OR event_type NOT IN ('rate', 'tag') THEN 'bad_event_type'
                 WHEN event_type = 'rate' AND (v IS NULL OR v NOT IN ('0.5','1.0','1.5','2.0','2.5','3.0','3.5','4.0','4.5','5.0')) THEN 'bad_value'
                 WHEN event_type = 'tag' AND v IS NULL THEN 'bad_value' END AS reason
  FROM ev_typed
),
decoded_events AS (
  SELECT "partition", "offset", arrival, user_id, movie_id, v AS value, event_time, event_type
  FROM ev_class WHERE reason IS NULL
),
pred_json AS (
  SELECT "timestamp", "partition", "offset", CASE WHEN json_valid(decode(value)) THEN decode(value) END AS j
  FROM prediction_topic
),
pred_decoded AS (
  SELECT strftime(timezone('UTC', "timestamp"), '%Y.%m.%d') AS "day", "partition", "offset",
         timezone('UTC', "timestamp") AS arrival,
         TRY_CAST(json_extract(j, '$.user_id') AS INTEGER) AS user_id,
         TRY_CAST(json_extract(j, '$.movie_id') AS INTEGER) AS movie_id,
         TRY_CAST(json_extract(j, '$.prediction') AS FLOAT) AS prediction,
         json_extract_string(j, '$.title') AS title,
         TRY_CAST(json_extract(j, '$.genres') AS VARCHAR[]) AS genres
  FROM pred_json
  WHERE coalesce(json_type(j) = 'OBJECT', false)
)
