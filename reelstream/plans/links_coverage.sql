SELECT coalesce(c.movie_id, l.movie_id) AS movie_id, c.movie_id IS NOT NULL AS in_catalogue,
       l.movie_id IS NOT NULL AS has_link, coalesce(l.tmdb_id IS NOT NULL, false) AS has_tmdb
FROM catalogue c FULL OUTER JOIN typed_links_t l ON c.movie_id = l.movie_id
