-- One row per engine, cycle and model input; slot is the input's position.
-- uses: fleet
SELECT dataset_id, split, engine_id, cycle_no, rul,
       unnest(range(13)) AS slot,
       unnest(['cycle_no', 'opset1', 'opset2', 'opset3', 'sensor2', 'sensor3', 'sensor4', 'sensor7',
               'sensor8', 'sensor11', 'sensor12', 'sensor15', 'sensor20']) AS feature,
       unnest([cycle_no::DOUBLE, opset1, opset2, opset3, sensor2, sensor3, sensor4, sensor7,
               sensor8, sensor11, sensor12, sensor15, sensor20]) AS x
FROM fleet
