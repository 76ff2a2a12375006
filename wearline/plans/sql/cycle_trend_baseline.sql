-- uses: fleet
WITH lines AS (
    SELECT dataset_id, count(*) AS n_train,
           if(min(cycle_no) = max(cycle_no), 0, regr_slope(rul, cycle_no)) AS slope,
           avg(rul) - slope * avg(cycle_no) AS intercept
    FROM fleet WHERE split = 'train' AND rul IS NOT NULL GROUP BY dataset_id
)
SELECT lines.*, count(rul) AS n_test, sqrt(avg((rul - intercept - slope * cycle_no) ** 2)) AS rmse,
       avg(abs(rul - intercept - slope * cycle_no)) AS mae
FROM lines LEFT JOIN (SELECT * FROM fleet WHERE split = 'test') USING (dataset_id)
GROUP BY ALL
