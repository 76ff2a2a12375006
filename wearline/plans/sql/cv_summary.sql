-- uses: scored
WITH folds AS (
    SELECT model_name, fold::VARCHAR AS fold_label, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
           coalesce(100 * avg(abs(e / nullif(y_true, 0))), 'inf'::DOUBLE) AS mape,
           if(min(y_true) = max(y_true), (max(abs(e)) = 0)::DOUBLE,
              1 - avg(e * e) / var_pop(y_true)) AS r2
    FROM scored WHERE fold IS NOT NULL GROUP BY ALL
)
SELECT * FROM folds
UNION ALL
SELECT model_name, 'mean', avg(rmse), avg(mae), avg(mape), avg(r2) FROM folds GROUP BY model_name
UNION ALL
SELECT model_name, 'std', stddev_pop(rmse), stddev_pop(mae),
       if(isfinite(max(mape)), stddev_pop(mape) FILTER (isfinite(mape)), NULL), stddev_pop(r2)
FROM folds GROUP BY model_name
