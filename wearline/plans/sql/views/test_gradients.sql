-- The absolute derivative of each test prediction by each scaled value of its window.
-- uses: window_units
SELECT model_name, dataset_id, engine_id, cycle_no, (cell // 13)::INT AS step_no, cell % 13 AS slot,
       abs(sum(slope * weight)) AS g
FROM (
    SELECT model_name, dataset_id, engine_id, cycle_no, slope, unnest(kernel) AS weight,
           unnest(range(325)) AS cell
    FROM window_units WHERE split = 'test' AND y_true IS NOT NULL)
GROUP BY ALL
