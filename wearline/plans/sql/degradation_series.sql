-- uses: fleet, latest_predictions
SELECT dataset_id, split, engine_id, cycle_no, rul, y_pred AS predicted_rul, sensor2, sensor3, sensor4
FROM fleet
LEFT JOIN (SELECT * FROM latest_predictions WHERE model_name = 'conv_a')
    USING (dataset_id, split, engine_id, cycle_no)
