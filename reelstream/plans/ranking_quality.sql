WITH relevant AS (SELECT h.user_id, h.movie_id FROM hash_split h SEMI JOIN user_factors u ON u.id = h.user_id WHERE NOT is_train AND rating >= 4),
per_user AS (SELECT user_id, count(*) AS n FROM relevant GROUP BY user_id),
fans AS (SELECT movie_id, count(*) AS n FROM hash_split WHERE is_train GROUP BY movie_id),
scores AS (SELECT u.id AS user_id, i.id AS movie_id, list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[]) AS s, coalesce(f.n, 0) AS fans
           FROM user_factors u SEMI JOIN per_user p ON p.user_id = u.id CROSS JOIN item_factors i LEFT JOIN fans f ON f.movie_id = i.id),
unseen AS (SELECT s.* FROM scores s ANTI JOIN (SELECT * FROM hash_split WHERE is_train) t ON t.user_id = s.user_id AND t.movie_id = s.movie_id),
lists AS (SELECT 'model' AS method, user_id, movie_id, row_number() OVER (PARTITION BY user_id ORDER BY s DESC, movie_id) AS rk FROM unseen
          UNION ALL SELECT 'popular', user_id, movie_id, row_number() OVER (PARTITION BY user_id ORDER BY fans DESC, movie_id) FROM unseen),
hits AS (SELECT method, user_id, count(*) AS hits, sum(1 / log2(rk + 1)) AS gain FROM lists JOIN relevant USING (user_id, movie_id) WHERE rk <= 10 GROUP BY ALL),
both_methods AS (SELECT m.method, p.user_id, p.n, coalesce(hits, 0) AS hits, coalesce(gain, 0) AS gain,
                        list_sum(list_transform(range(1, least(10, p.n) + 1), lambda r: 1 / log2(r + 1))) AS ideal
                 FROM per_user p CROSS JOIN (VALUES ('model'), ('popular')) m(method) LEFT JOIN hits h ON h.method = m.method AND h.user_id = p.user_id)
SELECT method, count(*) AS n_users, CAST(sum(hits) AS BIGINT) AS n_hits, avg(hits / 10) AS precision, avg(hits / n) AS recall, avg(gain / ideal) AS ndcg
FROM both_methods GROUP BY method
