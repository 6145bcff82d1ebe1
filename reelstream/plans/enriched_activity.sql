SELECT r.user_id, r.movie_id, c.title, c.genres, r.rating, r."timestamp" AS rating_time, t.tag, t."timestamp" AS tag_time
FROM keyed_ratings r JOIN catalogue c USING (movie_id)
LEFT JOIN keyed_tags t ON t.user_id = r.user_id AND t.movie_id = r.movie_id
