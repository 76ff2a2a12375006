WITH accepted AS (
    SELECT *, [cycle_no::DOUBLE, opset1, opset2, opset3, sensor2, sensor3, sensor4, sensor7, sensor8, sensor11,
               sensor12, sensor15, sensor20] AS inputs
    FROM telemetry
    WHERE engine_id IS NOT NULL AND cycle_no IS NOT NULL AND arrival_time <= event_time + INTERVAL 24 HOUR),
paused AS (
    SELECT *, lag(event_time) OVER (PARTITION BY dataset_id, engine_id ORDER BY event_time) AS previous FROM accepted),
placed AS (
    SELECT *, max(if(event_time <= previous + INTERVAL 8 HOUR, NULL, event_time)) OVER (
        PARTITION BY dataset_id, engine_id ORDER BY event_time) AS first_event
    FROM paused),
sessions AS (
    SELECT dataset_id, engine_id, first_event, max(event_time) AS last_event, count(DISTINCT cycle_no) AS cycles
    FROM placed GROUP BY ALL),
supplied AS (
    SELECT * FROM placed
    QUALIFY row_number() OVER (
        PARTITION BY dataset_id, engine_id, first_event, cycle_no ORDER BY arrival_time, message_id) = 1),
windows AS (
    SELECT dataset_id, engine_id, first_event, cycle_no, flatten(list(inputs) OVER latest) AS cells
    FROM supplied
    WHERE len([x FOR x IN inputs IF isfinite(x)]) = 13
    WINDOW latest AS (PARTITION BY dataset_id, engine_id, first_event ORDER BY cycle_no RANGE 24 PRECEDING)
    QUALIFY count(*) OVER latest = 25),
last_windows AS (
    SELECT dataset_id, engine_id, first_event, max(cycle_no) AS last_cycle, arg_max(cells, cycle_no) AS cells
    FROM windows GROUP BY ALL),
forecasts AS (
    SELECT dataset_id, engine_id, first_event, last_cycle, out_bias + list_sum([
        out_weights[u + 1] * greatest(0, biases[u + 1] + list_sum([
            weights[325 * u + c + 1] * (cells[c + 1] - centers[c % 13 + 1]) / spreads[c % 13 + 1] FOR c IN range(325)]))
        FOR u IN range(len(biases))]) AS y_pred
    FROM last_windows, saved_models
    WHERE model_name = 'net')
SELECT sessions.*, last_cycle, y_pred,
       (SELECT max(arrival_time) FROM telemetry) > last_event + INTERVAL 32 HOUR AS is_silent
FROM sessions LEFT JOIN forecasts USING (dataset_id, engine_id, first_event)
