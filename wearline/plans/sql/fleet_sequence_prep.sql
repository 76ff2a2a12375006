-- uses: scaled_fleet
SELECT dataset_id, split, engine_id, cycle_no, rul AS y_true,
       flatten(list(z) OVER (PARTITION BY dataset_id, split, engine_id ORDER BY cycle_no
                             ROWS BETWEEN 25 PRECEDING AND 1 PRECEDING)) AS window_values
FROM scaled_fleet WHERE kind = 'minmax'
QUALIFY len(window_values) = 325
