-- uses: fleet
-- A length exceeds an interpolated percentile exactly if it exceeds the value just below that.
WITH engines AS (
    SELECT dataset_id, engine_id, count(*) AS max_cycle, avg(sensor2) AS avg_sensor2,
           (max(rul) - min(rul)) / count(*) AS degradation_rate
    FROM fleet WHERE split = 'train' GROUP BY ALL
)
SELECT * EXCLUDE (shorter, n), len([i FOR i IN range(1, 5) IF shorter > (n - 1) * i // 5])::INT AS stratum
FROM (SELECT *, rank() OVER (ORDER BY max_cycle) - 1 AS shorter, count(*) OVER () AS n FROM engines)
