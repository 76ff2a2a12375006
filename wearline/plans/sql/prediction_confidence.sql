-- uses: latest_predictions
SELECT model_name, dataset_id, split, engine_id, cycle_no, len(usable)::INT AS n_draws,
       list_avg(usable) AS draw_mean, list_stddev_pop(usable) AS draw_std,
       if(n_draws = 0, 0.5, least(1, 1 / (draw_std + 1e-8))) AS confidence
FROM (SELECT *, [d FOR d IN draws IF isfinite(d)] AS usable FROM latest_predictions)
WHERE draws IS NOT NULL
