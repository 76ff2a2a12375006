-- Each validation loss with the number of rows since its run last improved.
-- uses: logs
SELECT *, pos - max(if(improves, pos, 0)) OVER (PARTITION BY run_id ORDER BY epoch_no) AS stall
FROM (
    SELECT *, row_number() OVER run AS pos,
           v IS NOT NULL AND coalesce(v < min(v) OVER (
               run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS improves
    FROM logs WHERE metric = 'val_loss'
    WINDOW run AS (PARTITION BY run_id ORDER BY epoch_no))
