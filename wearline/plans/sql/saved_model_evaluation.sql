-- uses: window_predictions
SELECT model_name, count(e) AS n, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
       if(n > 0, coalesce(100 * avg(abs(e / nullif(y_true, 0))), 'inf'::DOUBLE), NULL) AS mape,
       if(min(y_true) = max(y_true), (max(abs(e)) = 0)::DOUBLE, 1 - avg(e * e) / var_pop(y_true)) AS r2,
       max(abs(e)) AS max_error, avg(e) AS mean_error
FROM saved_models
LEFT JOIN (SELECT *, y_true - y_pred AS e FROM window_predictions WHERE split = 'test')
    USING (model_name)
GROUP BY model_name
