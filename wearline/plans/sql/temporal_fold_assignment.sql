-- uses: fleet
SELECT dataset_id, engine_id, cycle_no, row_no,
       len([i FOR i IN range(1, 6) IF row_no >= n - (6 - i) * (n // 6)])::INT AS test_fold
FROM (
    SELECT *, row_number() OVER (ORDER BY cycle_no, dataset_id, engine_id) - 1 AS row_no,
           count(*) OVER () AS n
    FROM fleet WHERE split = 'train')
