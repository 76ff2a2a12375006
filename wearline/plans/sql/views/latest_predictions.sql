-- The latest scoring of each cycle by each model, with non-finite values as null.
SELECT * REPLACE (if(isfinite(y_true), y_true, NULL) AS y_true,
                  if(isfinite(y_pred), y_pred, NULL) AS y_pred)
FROM predictions
QUALIFY row_number() OVER (
    PARTITION BY model_name, dataset_id, split, engine_id, cycle_no ORDER BY prediction_id DESC) = 1
