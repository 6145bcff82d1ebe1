SELECT "day", genre, count(*) AS n_predictions, avg(prediction) AS avg_prediction
FROM (SELECT "day", prediction, unnest(list_distinct(genres)) AS genre FROM pred_decoded WHERE prediction IS NOT NULL)
GROUP BY "day", genre
