SELECT "day", "partition", "offset", user_id, movie_id, prediction, title, genres FROM pred_decoded
