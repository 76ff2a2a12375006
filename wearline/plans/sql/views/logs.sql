-- The latest logged value of each run, metric and epoch.
SELECT run_id, metric, epoch_no, if(isfinite(metric_value), metric_value, NULL) AS v
FROM epoch_logs
QUALIFY row_number() OVER (PARTITION BY run_id, metric, epoch_no ORDER BY log_id DESC) = 1
