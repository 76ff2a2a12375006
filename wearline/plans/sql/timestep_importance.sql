-- uses: test_gradients
SELECT dataset_id, step_no, count(*) // 13 AS n, avg(g) AS importance
FROM test_gradients WHERE model_name = 'net' GROUP BY ALL
