-- The three scalers, fitted on the train rows.
-- uses: input_values
SELECT kind, feature, n, center, if(spread = 0, 1, spread) AS spread
FROM (
    SELECT feature, count(x) AS n,
           unnest(['minmax', 'standard', 'robust']) AS kind,
           unnest([min(x), avg(x), median(x)]) AS center,
           unnest([max(x) - min(x), if(min(x) = max(x), 0, stddev_pop(x)),
                   quantile_cont(x, 0.75) - quantile_cont(x, 0.25)]) AS spread
    FROM input_values WHERE split = 'train' GROUP BY feature)
