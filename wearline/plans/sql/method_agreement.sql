-- uses: scores
WITH runs AS (
    SELECT run_id, list(method_name ORDER BY first_id)[1] AS first_method,
           list(method_name ORDER BY first_id)[2] AS second_method
    FROM (SELECT run_id, method_name, min(score_id) AS first_id FROM scores GROUP BY ALL)
    GROUP BY run_id
), pairs AS (
    SELECT run_id, first_method, second_method, feature,
           coalesce(max(score) FILTER (method_name = first_method), 0) AS x,
           coalesce(max(score) FILTER (method_name = second_method), 0) AS y
    FROM scores JOIN runs USING (run_id) GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER by_x + count(*) OVER by_x AS rank_x, rank() OVER by_y + count(*) OVER by_y AS rank_y
    FROM pairs WINDOW by_x AS (PARTITION BY run_id ORDER BY x), by_y AS (PARTITION BY run_id ORDER BY y)
)
SELECT run_id, first_method, second_method, count(*)::INT AS n_features,
       CASE WHEN second_method IS NULL THEN 1
            WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(rank_x, rank_y) END AS rank_correlation,
       CASE WHEN round(rank_correlation, 9) > 0.7 THEN 'high'
            WHEN round(rank_correlation, 9) > 0.4 THEN 'medium' ELSE 'low' END AS agreement
FROM ranked GROUP BY run_id, first_method, second_method
