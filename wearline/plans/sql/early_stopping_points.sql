-- uses: stalls
SELECT run_id, stop_epoch,
       max(epoch_no) FILTER (improves AND (epoch_no > stop_epoch) IS NOT TRUE) AS best_epoch,
       min(v) FILTER ((epoch_no > stop_epoch) IS NOT TRUE) AS best_val_loss,
       count(*) FILTER (epoch_no > stop_epoch) AS epochs_saved
FROM (SELECT *, min(if(stall = 20, epoch_no, NULL)) OVER (PARTITION BY run_id) AS stop_epoch FROM stalls)
GROUP BY ALL
