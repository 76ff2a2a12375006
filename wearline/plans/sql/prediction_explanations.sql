-- uses: window_predictions, test_gradients
WITH means AS (
    SELECT dataset_id, engine_id, cycle_no, slot, step_no, avg(g) AS g
    FROM test_gradients WHERE model_name = 'net'
    GROUP BY dataset_id, engine_id, cycle_no, GROUPING SETS (slot, step_no)
)
SELECT dataset_id, engine_id, cycle_no, y_true, y_pred, y_true - y_pred AS residual,
       abs(y_true - y_pred) AS absolute_error,
       list(g ORDER BY slot) FILTER (slot IS NOT NULL) AS feature_contributions,
       list(g ORDER BY step_no) FILTER (step_no IS NOT NULL) AS step_importance
FROM window_predictions JOIN means USING (dataset_id, engine_id, cycle_no)
WHERE model_name = 'net' AND split = 'test'
GROUP BY ALL
