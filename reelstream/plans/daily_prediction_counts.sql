SELECT "day", count(*) AS n_predictions, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       avg(prediction) AS avg_prediction
FROM pred_decoded GROUP BY "day"
