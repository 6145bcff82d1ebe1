WITH v AS (SELECT DISTINCT user_id, movie_id, rating, secs FROM r_reason WHERE reason IS NULL)
SELECT user_id, movie_id, count(*) AS n_versions,
       arg_min(rating, (secs, rating)) AS first_rating, make_timestamp(min(secs) * 1000000) AS first_time,
       arg_max(rating, (secs, rating)) AS last_rating, make_timestamp(max(secs) * 1000000) AS last_time
FROM v GROUP BY user_id, movie_id HAVING count(*) >= 2
