-- The data lines of the delivered fleet files, typed, with the reason why one cannot be loaded.
WITH lines AS (
    SELECT DISTINCT *, [trim(field, ' ' || chr(13)) FOR field IN string_split(line_text, ',')] AS fields
    FROM csv_lines
    WHERE regexp_matches(file_path, '(^|/)Processed_(Train|Test)_[0-9]{3}\.csv$')
      AND trim(line_text, ' ' || chr(13)) != ''
), picked AS (
    SELECT line.*, len(line.fields) = len(header.fields) AS fits,
           [line.fields[list_position(header.fields, name)] FOR name IN ['ID', 'Cycle']] AS ids,
           [line.fields[list_position(header.fields, name)] FOR name IN [
               'OpSet1', 'OpSet2', 'OpSet3', 'SensorMeasure2', 'SensorMeasure3', 'SensorMeasure4',
               'SensorMeasure7', 'SensorMeasure8', 'SensorMeasure11', 'SensorMeasure12',
               'SensorMeasure15', 'SensorMeasure20', 'RUL']] AS texts
    FROM lines line
    LEFT JOIN (SELECT * FROM lines WHERE line_no = 1) header USING (file_path)
    WHERE line.line_no > 1
), typed AS (
    SELECT *, [if(regexp_full_match(t, '[0-9]{1,18}'), try_cast(t AS BIGINT), NULL) FOR t IN ids] AS k,
           [if(regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'),
               try_cast(t AS DOUBLE), NULL) FOR t IN texts] AS v
    FROM picked
)
SELECT file_path, line_no, line_text,
       regexp_extract(file_path, '([0-9]{3})\.csv$', 1)::BIGINT AS dataset_id,
       lower(regexp_extract(file_path, '(Train|Test)_[0-9]{3}\.csv$', 1)) AS split,
       k[1] AS engine_id, k[2] AS cycle_no, v[1] AS opset1, v[2] AS opset2, v[3] AS opset3,
       v[4] AS sensor2, v[5] AS sensor3, v[6] AS sensor4, v[7] AS sensor7, v[8] AS sensor8,
       v[9] AS sensor11, v[10] AS sensor12, v[11] AS sensor15, v[12] AS sensor20, v[13] AS rul,
       CASE WHEN fits IS NOT TRUE THEN 'field_count'
            WHEN list_count(k) < 2 THEN 'bad_key'
            WHEN len([x FOR x IN v IF isfinite(x)])
                 < len([t FOR t IN texts IF t NOT IN ('', 'NA', 'NaN', 'null')]) THEN 'bad_number'
       END AS reason
FROM typed
