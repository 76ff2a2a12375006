-- uses: scored
SELECT dataset_id, split, model_name, count(DISTINCT engine_id) AS engines, count(*) AS n,
       sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
       coalesce(100 * avg(abs(e / nullif(y_true, 0))), 'inf'::DOUBLE) AS mape,
       if(min(y_true) = max(y_true), (max(abs(e)) = 0)::DOUBLE, 1 - avg(e * e) / var_pop(y_true)) AS r2,
       row_number() OVER (PARTITION BY dataset_id, split ORDER BY rmse, model_name) AS place
FROM scored GROUP BY dataset_id, split, model_name
