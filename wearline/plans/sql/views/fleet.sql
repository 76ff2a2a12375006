-- The current reading of each engine and cycle.
-- uses: finite_readings
SELECT * EXCLUDE (reading_id)
FROM finite_readings
WHERE engine_id IS NOT NULL AND cycle_no IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY dataset_id, split, engine_id, cycle_no ORDER BY reading_id DESC) = 1
