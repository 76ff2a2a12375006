-- uses: delivered_lines
SELECT dataset_id, split, engine_id, cycle_no, file_path, COLUMNS('^(opset|sensor|rul)')
FROM delivered_lines WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY dataset_id, split, engine_id, cycle_no ORDER BY file_path DESC, line_no DESC) = 1
