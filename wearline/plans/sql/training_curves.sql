-- uses: logs
SELECT run_id, metric, epoch_no, train_value, val_value
FROM (SELECT run_id, metric, epoch_no, v AS train_value FROM logs WHERE NOT starts_with(metric, 'val_'))
FULL JOIN (
    SELECT run_id, metric[5:] AS metric, epoch_no, v AS val_value
    FROM logs WHERE starts_with(logs.metric, 'val_')
) USING (run_id, metric, epoch_no)
