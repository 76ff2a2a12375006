-- uses: live_units
SELECT dataset_id, engine_id, cycle_no, any_value(out_bias) + sum(slope * a) AS y_pred, ready_at
FROM live_units GROUP BY ALL
