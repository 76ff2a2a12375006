-- The newest delivered line of each cycle, with its inputs as the saved model net scales them.
-- uses: delivered_lines
SELECT dataset_id, split, engine_id, cycle_no, [(x[i] - centers[i]) / spreads[i] FOR i IN range(1, 14)]
           AS scaled_inputs, rul
FROM (
    SELECT *, [cycle_no::DOUBLE, opset1, opset2, opset3, sensor2, sensor3, sensor4, sensor7, sensor8,
               sensor11, sensor12, sensor15, sensor20] AS x
    FROM delivered_lines WHERE reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY dataset_id, split, engine_id, cycle_no ORDER BY file_path DESC, line_no DESC) = 1
), saved_models
WHERE model_name = 'net'
