-- One row per engine, cycle and channel.
-- uses: fleet
SELECT dataset_id, split, engine_id, cycle_no, channel, reading, rul
FROM fleet UNPIVOT INCLUDE NULLS (reading FOR channel IN (COLUMNS('^(opset|sensor)')))
