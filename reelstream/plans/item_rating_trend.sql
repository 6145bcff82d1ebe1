WITH m AS (SELECT movie_id, CAST(date_trunc('month', "timestamp") AS DATE) AS month, count(*) AS n_ratings,
                  avg(rating) AS avg_rating FROM keyed_ratings GROUP BY 1, 2)
SELECT movie_id, month, n_ratings, avg_rating, lag(avg_rating) OVER (PARTITION BY movie_id ORDER BY month) AS prev_avg_rating,
       avg_rating - lag(avg_rating) OVER (PARTITION BY movie_id ORDER BY month) AS change
FROM m
