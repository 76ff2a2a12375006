SELECT *, coalesce((axis_value - min(axis_value) OVER study)
                   / nullif(max(axis_value) OVER study - min(axis_value) OVER study, 0), 0.5) AS height
FROM (
    SELECT study_id, trial_no,
           unnest(['objective', 'learning_rate', 'batch_size', 'hidden_units', 'dropout_rate']) AS axis,
           unnest([objective, params.learning_rate, params.batch_size, params.hidden_units,
                   params.dropout_rate]) AS axis_value
    FROM tuning_trials WHERE trial_state = 'COMPLETE' AND isfinite(objective))
WHERE isfinite(axis_value)
WINDOW study AS (PARTITION BY study_id, axis)
