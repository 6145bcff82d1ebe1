WITH m AS (SELECT avg(rating::DOUBLE) FILTER (WHERE is_train) AS train_mean,
                  count(*) FILTER (WHERE is_train) AS train_rows, count(*) FILTER (WHERE NOT is_train) AS test_rows
           FROM hash_split)
SELECT m.train_rows, m.test_rows, CASE WHEN m.test_rows > 0 THEN m.train_mean END AS train_mean,
       (SELECT sqrt(avg(power(m.train_mean - rating::DOUBLE, 2))) FROM hash_split WHERE NOT is_train) AS rmse
FROM m
