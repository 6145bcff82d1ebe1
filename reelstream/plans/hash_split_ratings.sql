SELECT user_id, movie_id, rating, is_train FROM hash_split
