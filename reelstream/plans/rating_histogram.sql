SELECT rating, count(*) AS n_ratings, count(*) / sum(count(*)) OVER () AS share
FROM keyed_ratings GROUP BY rating
