-- Each cycle with the unscaled inputs of the 25 rows before it, and of the 25 rows up to it.
-- uses: input_values
SELECT dataset_id, split, engine_id, cycle_no, rul AS y_true,
       flatten(list(z) OVER (series ROWS BETWEEN 25 PRECEDING AND 1 PRECEDING)) AS before,
       flatten(list(z) OVER (series ROWS 24 PRECEDING)) AS up_to
FROM (
    SELECT dataset_id, split, engine_id, cycle_no, rul, list(x ORDER BY slot) AS z
    FROM input_values GROUP BY ALL)
WINDOW series AS (PARTITION BY dataset_id, split, engine_id ORDER BY cycle_no)
