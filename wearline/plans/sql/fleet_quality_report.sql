-- uses: finite_readings
WITH received AS (SELECT DISTINCT * FROM finite_readings),
cells AS (
    SELECT dataset_id, split, engine_id, unnest(range(14)) AS slot,
           unnest(['cycle_no', 'opset1', 'opset2', 'opset3', 'sensor2', 'sensor3', 'sensor4', 'sensor7',
                   'sensor8', 'sensor11', 'sensor12', 'sensor15', 'sensor20', 'rul']) AS name,
           unnest([cycle_no::DOUBLE, opset1, opset2, opset3, sensor2, sensor3, sensor4, sensor7,
                   sensor8, sensor11, sensor12, sensor15, sensor20, rul]) AS x
    FROM received WHERE engine_id IS NOT NULL
), checked AS (
    SELECT dataset_id, split, engine_id, slot, name, count(*) - count(x) AS n_missing,
           count(DISTINCT x) AS n_values
    FROM cells GROUP BY ALL
)
SELECT dataset_id, split, engine_id, 'missing_values' AS issue, sum(n_missing)::BIGINT AS issue_count,
       NULL::VARCHAR[] AS column_names
FROM checked WHERE n_missing > 0 GROUP BY dataset_id, split, engine_id
UNION ALL
SELECT dataset_id, split, engine_id, 'constant_columns', count(*), list(name ORDER BY slot)
FROM checked WHERE n_values <= 1 GROUP BY dataset_id, split, engine_id
UNION ALL
SELECT dataset_id, split, engine_id, if(engine_id IS NULL, 'loading_error', 'negative_rul'), count(*), NULL
FROM received WHERE rul < 0 OR engine_id IS NULL GROUP BY dataset_id, split, engine_id
