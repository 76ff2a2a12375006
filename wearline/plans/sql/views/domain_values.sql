-- Sensor relations and label-based rates of each cycle.
-- uses: fleet
SELECT dataset_id, split, engine_id, cycle_no,
       coalesce(sensor2 / nullif(sensor3, 0), 0) AS sensor_ratio_2_3,
       coalesce(sensor2 - sensor3, 0) AS sensor_diff_2_3,
       coalesce(sensor2 - 2 * lag(sensor2) OVER w + lag(sensor2, 2) OVER w, 0) AS sensor2_acceleration,
       coalesce(sensor3 - 2 * lag(sensor3) OVER w + lag(sensor3, 2) OVER w, 0) AS sensor3_acceleration,
       coalesce(sensor4 - 2 * lag(sensor4) OVER w + lag(sensor4, 2) OVER w, 0) AS sensor4_acceleration,
       coalesce((max(rul) OVER engine - rul) / nullif(cycle_no, 0), 0) AS degradation_rate,
       coalesce(rul / nullif(cycle_no, 0), 0) AS remaining_cycles_ratio
FROM fleet
WINDOW engine AS (PARTITION BY dataset_id, split, engine_id),
       w AS (PARTITION BY dataset_id, split, engine_id ORDER BY cycle_no)
