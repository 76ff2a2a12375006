-- uses: engine_windows, model_units
WITH cells AS (
    SELECT unnest(range(325)) AS cell, unnest(before) AS x
    FROM engine_windows WHERE split = 'test' AND y_true IS NOT NULL AND list_count(before) = 325
), slopes AS (
    SELECT cell, sum(out_weight * weight) AS slope
    FROM (
        SELECT out_weight, unnest(range(325)) AS cell, unnest(raw_kernel) AS weight
        FROM model_units WHERE model_name = 'linear')
    GROUP BY ALL
), inputs AS (
    SELECT cell % 13 AS slot, avg(abs(slope * (x - mean))) AS importance
    FROM cells JOIN slopes USING (cell)
    JOIN (SELECT cell, avg(x) AS mean FROM cells GROUP BY ALL) USING (cell)
    GROUP BY ALL
)
SELECT feature, importance, row_number() OVER (ORDER BY importance DESC, slot)::INT AS place
FROM inputs JOIN (SELECT DISTINCT slot, feature FROM input_values) USING (slot)
