SELECT study_id, trial_no, objective, min(objective) OVER study AS best_so_far,
       coalesce(objective < min(objective) OVER (
           study ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS improved
FROM tuning_trials WHERE trial_state = 'COMPLETE' AND isfinite(objective)
WINDOW study AS (PARTITION BY study_id ORDER BY trial_no)
