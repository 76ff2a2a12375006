WITH messages AS (
    SELECT DISTINCT message_id, dataset_id, engine_id,
           make_timestamp(epoch_us(event_time))::DATE AS event_day,
           if(isfinite(COLUMNS('^(opset|sensor).*')), COLUMNS('^(opset|sensor).*'), NULL)
    FROM telemetry
    WHERE engine_id IS NOT NULL AND epoch_us(arrival_time) - epoch_us(event_time) <= 86400000000
), channels AS (
    SELECT dataset_id, engine_id, event_day, channel, count(*) AS n, count(x) AS n_present,
           count(DISTINCT x) AS n_values
    FROM messages UNPIVOT INCLUDE NULLS (x FOR channel IN (COLUMNS('^(opset|sensor)')))
    GROUP BY ALL
)
SELECT dataset_id, engine_id, event_day, max(n) AS messages,
       sum(n - n_present)::BIGINT AS missing_values,
       (count(*) FILTER (channel LIKE 'sensor%' AND n_values <= 1))::INT AS constant_sensors
FROM channels GROUP BY ALL
