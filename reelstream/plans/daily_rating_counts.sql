SELECT CAST("timestamp" AS DATE) AS "day", count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating
FROM keyed_ratings GROUP BY 1
