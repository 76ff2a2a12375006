-- The statistics of each engine's whole series of each channel.
-- uses: channel_readings
SELECT dataset_id, split, engine_id, channel, count(reading) AS n, avg(reading) AS mean,
       stddev_samp(reading) AS std, var_samp(reading) AS var,
       CASE WHEN n < 3 THEN NULL WHEN min(reading) = max(reading) THEN 0
            ELSE skewness(centered) END AS skew,
       CASE WHEN n < 4 THEN NULL WHEN min(reading) = max(reading) THEN 0
            ELSE kurtosis(centered) END AS kurtosis,
       if(n = count(*), quantile_cont(reading, 0.25), NULL) AS p25,
       if(n = count(*), quantile_cont(reading, 0.50), NULL) AS p50,
       if(n = count(*), quantile_cont(reading, 0.75), NULL) AS p75,
       if(n = count(*), quantile_cont(reading, 0.90), NULL) AS p90,
       if(n = count(*), quantile_cont(reading, 0.95), NULL) AS p95,
       max(reading) - min(reading) AS value_range, p75 - p25 AS iqr
FROM (
    SELECT *, reading - avg(reading) OVER (
        PARTITION BY dataset_id, split, engine_id, channel) AS centered
    FROM channel_readings)
GROUP BY dataset_id, split, engine_id, channel
