-- uses: calibration
SELECT * EXCLUDE (score), coalesce(score, 'inf'::DOUBLE) AS calibration_score,
       calibration_score < std_error / 2 AS is_well_calibrated
FROM (
    SELECT model_name, count(*) AS n, avg(e) AS prediction_bias, avg(abs(e)) AS mean_abs_error,
           stddev_pop(e) AS std_error,
           CASE WHEN n < 3 THEN NULL WHEN min(e) = max(e) THEN 0 ELSE skewness(c) END AS skew,
           CASE WHEN n < 4 THEN NULL WHEN min(e) = max(e) THEN 0 ELSE kurtosis(c) END AS kurtosis
    FROM (SELECT *, e - avg(e) OVER (PARTITION BY model_name) AS c FROM scored)
    GROUP BY model_name)
LEFT JOIN (SELECT model_name, avg(abs(mean_error)) AS score FROM calibration GROUP BY ALL)
    USING (model_name)
