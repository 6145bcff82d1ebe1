SELECT 'ratings' AS source, coalesce(reason, 'valid') AS reason, count(*) AS n_rows FROM r_reason GROUP BY 2
UNION ALL
SELECT 'tags', coalesce(reason, 'valid'), count(*) FROM t_reason GROUP BY 2
UNION ALL
SELECT 'activity_topic', coalesce(reason, 'valid'), count(*) FROM ev_class GROUP BY 2
