-- uses: logs
WITH RECURSIVE standings AS (
    SELECT run_id, study_id, trial_no, 0 AS rung_epoch, 0::DOUBLE AS val_loss, 0::BIGINT AS rivals,
           0::BIGINT AS place, true AS promoted
    FROM tuning_trials
    UNION ALL
    SELECT run_id, study_id, trial_no, epoch_no, v, m, p, p <= greatest(1, m // 3)
    FROM (
        SELECT *, count(*) OVER (PARTITION BY study_id) AS m,
               row_number() OVER (PARTITION BY study_id ORDER BY v, trial_no) AS p
        FROM standings JOIN logs USING (run_id)
        WHERE promoted AND metric = 'val_loss' AND v IS NOT NULL
          AND epoch_no = greatest(1, 3 * rung_epoch) AND epoch_no <= 27)
)
SELECT * EXCLUDE (run_id) FROM standings WHERE rung_epoch > 0
