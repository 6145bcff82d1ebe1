WITH counts AS (
  SELECT CAST(event_time AS DATE) AS "day", movie_id, count(DISTINCT user_id) AS n_users FROM decoded_events GROUP BY ALL),
levels AS (
  SELECT *, coalesce((SELECT sum(b.n_users) FROM counts b WHERE b.movie_id = a.movie_id AND b."day" BETWEEN a."day" - 7 AND a."day" - 1), 0) / 7 AS before
  FROM counts a),
risen AS (SELECT *, round((n_users - before) / sqrt(before + 1), 6) AS rise FROM levels)
SELECT "day", CAST(rk AS INTEGER) AS rank, movie_id, title, n_users, before, rise
FROM (SELECT *, row_number() OVER (PARTITION BY "day" ORDER BY rise DESC, n_users DESC, movie_id) AS rk FROM risen WHERE rise > 0)
LEFT JOIN catalogue USING (movie_id) WHERE rk <= 10
