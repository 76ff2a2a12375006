-- uses: input_values
SELECT dataset_id, split, engine_id, cycle_no, row_number() OVER series - 31 AS start_row,
       rul AS y_true, lag(rul) OVER series AS last_rul,
       flatten(list(z) OVER (series ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)) AS window_values
FROM (
    SELECT dataset_id, split, engine_id, cycle_no, rul, list(x ORDER BY slot) AS z
    FROM input_values GROUP BY ALL)
WINDOW series AS (PARTITION BY dataset_id, split, engine_id ORDER BY cycle_no)
QUALIFY start_row >= 0 AND start_row % 5 = 0
