WITH r AS (SELECT user_id, count(*) AS n_ratings, avg(rating) AS avg_rating, min("timestamp") AS f, max("timestamp") AS l
           FROM keyed_ratings GROUP BY user_id),
     t AS (SELECT user_id, count(*) AS n_tags, min("timestamp") AS f, max("timestamp") AS l FROM keyed_tags GROUP BY user_id)
SELECT coalesce(r.user_id, t.user_id) AS user_id, coalesce(r.n_ratings, 0) AS n_ratings, coalesce(t.n_tags, 0) AS n_tags,
       r.avg_rating, least(r.f, t.f) AS first_time, greatest(r.l, t.l) AS last_time
FROM r FULL OUTER JOIN t ON r.user_id = t.user_id
