-- uses: stalls
SELECT run_id, epoch_no, row_number() OVER (PARTITION BY run_id ORDER BY epoch_no) AS reduction_no,
       pow(0.5, reduction_no) AS rate_share
FROM stalls WHERE stall > 0 AND stall % 10 = 0
