-- Each saved model's prediction for each complete window.
-- uses: window_units
SELECT model_name, dataset_id, split, engine_id, cycle_no, y_true,
       any_value(out_bias) + sum(slope * a) AS y_pred
FROM window_units GROUP BY ALL
