-- The usable predictions with their error e.
-- uses: latest_predictions
SELECT *, y_true - y_pred AS e FROM latest_predictions WHERE y_true - y_pred IS NOT NULL
