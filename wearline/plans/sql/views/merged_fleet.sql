-- The fleet after each cycle's highest-numbered message has replaced its channels.
-- uses: fleet
WITH messages AS (
    SELECT dataset_id, 'test' AS split, engine_id, cycle_no, message_id,
           if(isfinite(COLUMNS('^(opset|sensor).*')), COLUMNS('^(opset|sensor).*'), NULL)
    FROM telemetry WHERE engine_id IS NOT NULL AND cycle_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dataset_id, engine_id, cycle_no ORDER BY message_id DESC) = 1
)
SELECT messages.*, rul FROM messages LEFT JOIN fleet USING (dataset_id, split, engine_id, cycle_no)
UNION ALL BY NAME
SELECT * FROM fleet ANTI JOIN messages USING (dataset_id, split, engine_id, cycle_no)
