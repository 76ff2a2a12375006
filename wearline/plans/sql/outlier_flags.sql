-- uses: channel_readings
SELECT dataset_id, split, engine_id, cycle_no, channel, reading, (reading - mean) / std AS z_score,
       abs(z_score) > 3 + 1e-9 AS by_z,
       reading < q1 - 1.5 * (q3 - q1) - 1e-9 OR reading > q3 + 1.5 * (q3 - q1) + 1e-9 AS by_iqr
FROM channel_readings
JOIN (
    SELECT dataset_id, split, engine_id, channel, avg(reading) AS mean, stddev_samp(reading) AS std,
           quantile_cont(reading, 0.25) AS q1, quantile_cont(reading, 0.75) AS q3
    FROM channel_readings WHERE channel LIKE 'sensor%'
    GROUP BY ALL HAVING min(reading) < max(reading)
) USING (dataset_id, split, engine_id, channel)
WHERE by_z OR by_iqr
