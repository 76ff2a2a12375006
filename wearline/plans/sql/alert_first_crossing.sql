-- uses: latest_predictions
SELECT model_name, dataset_id, split, engine_id, cycle_no AS alert_cycle, y_pred, y_true,
       count(*) OVER engine AS cycles_below
FROM latest_predictions WHERE y_pred < 30
WINDOW engine AS (PARTITION BY model_name, dataset_id, split, engine_id)
QUALIFY cycle_no = min(cycle_no) OVER engine
