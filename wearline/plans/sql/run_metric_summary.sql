-- uses: logs
SELECT run_id, metric, count(*) AS epochs_run, last(v ORDER BY epoch_no) AS final_value,
       if(contains(metric, 'loss'), min(v), max(v)) AS best_value
FROM logs GROUP BY run_id, metric
