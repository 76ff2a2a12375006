-- uses: window_predictions
SELECT dataset_id, split, engine_id, cycle_no, engine_windows.y_true, y_pred
FROM engine_windows
LEFT JOIN (SELECT * FROM window_predictions WHERE model_name = 'net')
    USING (dataset_id, split, engine_id, cycle_no)
WHERE len(before) = 325
