SELECT movie_id, imdb_id, tmdb_id FROM typed_links_t
