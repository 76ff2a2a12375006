-- uses: fleet
SELECT dataset_id, split, count(*) AS total_engines, avg(n) AS avg_cycles, min(n) AS min_cycles,
       max(n) AS max_cycles, stddev_pop(n) AS std_cycles
FROM (SELECT dataset_id, split, engine_id, count(*) AS n FROM fleet GROUP BY ALL)
GROUP BY ALL
