-- The first message of each live engine's cycle, with its place in the order of arrival.
SELECT dataset_id, engine_id, cycle_no, arrival_time,
       rank() OVER (ORDER BY arrival_time, message_id) AS arrival_no,
       if(isfinite(COLUMNS('^(opset|sensor).*')), COLUMNS('^(opset|sensor).*'), NULL)
FROM telemetry WHERE engine_id IS NOT NULL AND cycle_no IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY dataset_id, engine_id, cycle_no ORDER BY arrival_time, message_id) = 1
