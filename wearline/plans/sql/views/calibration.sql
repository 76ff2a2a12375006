-- Each model's errors in ten half-open ranges of its predictions.
-- uses: scored
SELECT model_name, bin_no, lo + (bin_no - 1) * (hi - lo) / 10 AS range_low,
       lo + bin_no * (hi - lo) / 10 AS range_high, count(*) AS n_samples, avg(e) AS mean_error,
       stddev_pop(e) AS std_error
FROM (
    SELECT *, least(1 + floor((y_pred - lo) / (hi - lo) * 10), 10)::INT AS bin_no
    FROM scored
    JOIN (SELECT model_name, min(y_pred) AS lo, max(y_pred) AS hi FROM scored GROUP BY ALL)
        USING (model_name)
    WHERE y_pred < hi)
GROUP BY model_name, bin_no, lo, hi
