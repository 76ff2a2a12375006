-- Every received reading, with non-finite values as null.
SELECT reading_id, dataset_id, split, engine_id, cycle_no,
       if(isfinite(COLUMNS('^(opset|sensor|rul).*')), COLUMNS('^(opset|sensor|rul).*'), NULL)
FROM readings
