-- uses: input_values
WITH blanked AS (
    SELECT *, if(feature LIKE 'sensor%' AND min(x) OVER series < max(x) OVER series
                 AND abs(x - avg(x) OVER series) / stddev_samp(x) OVER series > 3 + 1e-9,
                 NULL, x) AS sound
    FROM input_values WHERE slot > 0
    WINDOW series AS (PARTITION BY dataset_id, split, engine_id, slot)
), bracketed AS (
    SELECT *, last_value(known IGNORE NULLS) OVER series AS a,
           first_value(known IGNORE NULLS) OVER (
               series ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b
    FROM (SELECT *, if(sound IS NULL, NULL, {c: cycle_no, v: sound}) AS known FROM blanked)
    WINDOW series AS (PARTITION BY dataset_id, split, engine_id, slot ORDER BY cycle_no)
)
SELECT dataset_id, split, engine_id, cycle_no, z[1] AS opset1, z[2] AS opset2, z[3] AS opset3,
       z[4] AS sensor2, z[5] AS sensor3, z[6] AS sensor4, z[7] AS sensor7, z[8] AS sensor8,
       z[9] AS sensor11, z[10] AS sensor12, z[11] AS sensor15, z[12] AS sensor20, rul, repaired
FROM (
    SELECT dataset_id, split, engine_id, cycle_no, rul,
           list(coalesce(sound, a.v + (b.v - a.v) * (cycle_no - a.c) / (b.c - a.c), a.v, b.v)
                ORDER BY slot) AS z,
           (count(coalesce(a.v, b.v)) - count(sound))::INT AS repaired
    FROM bracketed GROUP BY ALL)
