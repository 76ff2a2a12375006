-- uses: scored
SELECT model_name, error_p90, count(*) AS large_errors, avg((e < 0)::INT) AS over_prediction_ratio,
       avg(abs(e)) AS avg_error_magnitude
FROM scored
JOIN (
    SELECT model_name, quantile_cont(abs(e), 0.9) AS error_p90,
           list(abs(e) ORDER BY abs(e))[(count(*) - 1) * 9 // 10 + 1] AS just_below
    FROM scored GROUP BY ALL
) USING (model_name)
WHERE abs(e) > just_below
GROUP BY ALL
