-- uses: input_values
WITH scaled AS (
    SELECT *, (x - min(x) OVER series)
              / coalesce(nullif(max(x) OVER series - min(x) OVER series, 0), 1) AS v
    FROM input_values WINDOW series AS (PARTITION BY dataset_id, split, engine_id, slot)
)
SELECT dataset_id, split, engine_id, cycle_no, rul AS y_true,
       flatten(list(z) OVER (PARTITION BY dataset_id, split, engine_id ORDER BY cycle_no
                             ROWS BETWEEN 25 PRECEDING AND 1 PRECEDING)) AS window_values
FROM (
    SELECT dataset_id, split, engine_id, cycle_no, rul, list(v ORDER BY slot) AS z
    FROM scaled GROUP BY ALL)
QUALIFY len(window_values) = 325
