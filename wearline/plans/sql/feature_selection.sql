-- uses: temporal, rolling
WITH wide AS (
    SELECT channel, rul, temporal.reading, diff_1, diff_2, pct_change, cumsum, cummean,
           COLUMNS('^rolling_')
    FROM channel_readings
    JOIN temporal USING (dataset_id, split, engine_id, cycle_no, channel)
    JOIN rolling USING (dataset_id, split, engine_id, cycle_no, channel)
    WHERE split = 'train'
), candidates AS (
    SELECT if(kind = 'reading', channel, channel || '_' || kind) AS feature, x, rul
    FROM wide UNPIVOT (x FOR kind IN (COLUMNS(* EXCLUDE (channel, rul))))
    UNION ALL
    SELECT 'cycle_no', cycle_no, rul FROM fleet WHERE split = 'train'
)
SELECT feature, abs(corr(x, rul)) AS abs_correlation,
       row_number() OVER (ORDER BY abs_correlation DESC, feature)::INT AS place
FROM candidates WHERE rul IS NOT NULL
GROUP BY feature HAVING min(x) < max(x) AND min(rul) < max(rul)
QUALIFY place <= 50
