SELECT user_id, movie_id, tag, "timestamp" FROM keyed_tags
