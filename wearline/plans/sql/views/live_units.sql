-- Each complete run of 25 live cycles with the output and the slope of each unit of the model net.
-- uses: first_arrivals, model_units
SELECT *, raw_bias + list_dot_product(raw_kernel, [v FOR v IN x]) AS a,
       if(a > 0 OR activation = 'identity', out_weight, 0) AS slope
FROM (
    SELECT dataset_id, engine_id, cycle_no, max(arrival_time) OVER run AS ready_at,
           max(arrival_no) OVER run AS ready_no,
           flatten(list([cycle_no::DOUBLE, opset1, opset2, opset3, sensor2, sensor3, sensor4, sensor7,
                         sensor8, sensor11, sensor12, sensor15, sensor20]) OVER run) AS x
    FROM first_arrivals
    WINDOW run AS (PARTITION BY dataset_id, engine_id ORDER BY cycle_no RANGE 24 PRECEDING)
    QUALIFY list_count(x) = 325
), model_units
WHERE model_name = 'net'
