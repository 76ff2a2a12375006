-- uses: fleet
WITH grid AS (
    SELECT dataset_id, split, engine_id,
           unnest(range(cycle_no, if(next_cycle - cycle_no <= 26, next_cycle, cycle_no + 1))) AS cycle_no
    FROM (
        SELECT *, lead(cycle_no) OVER (
            PARTITION BY dataset_id, split, engine_id ORDER BY cycle_no) AS next_cycle
        FROM fleet)
)
SELECT dataset_id, split, engine_id, cycle_no, fleet.cycle_no IS NULL AS is_inserted,
       last_value(COLUMNS('^(opset|sensor)') IGNORE NULLS) OVER (
           PARTITION BY dataset_id, split, engine_id ORDER BY cycle_no),
       rul
FROM grid LEFT JOIN fleet USING (dataset_id, split, engine_id, cycle_no)
