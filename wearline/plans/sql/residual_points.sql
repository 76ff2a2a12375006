-- uses: scored
SELECT model_name, dataset_id, split, engine_id, cycle_no, y_true, y_pred, e AS residual,
       min(least(y_true, y_pred)) OVER (PARTITION BY model_name) AS line_low,
       max(greatest(y_true, y_pred)) OVER (PARTITION BY model_name) AS line_high
FROM scored
