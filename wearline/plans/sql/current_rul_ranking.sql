-- uses: engine_windows, model_units
WITH newest AS (
    SELECT dataset_id, engine_id, max(cycle_no) AS last_cycle, arg_max(up_to, cycle_no) AS x
    FROM engine_windows WHERE split = 'test' AND list_count(up_to) = 325 GROUP BY ALL
)
SELECT dataset_id, engine_id, last_cycle,
       any_value(out_bias) + sum(out_weight * greatest(raw_bias + list_dot_product(raw_kernel, x), 0))
           AS y_pred,
       row_number() OVER (PARTITION BY dataset_id ORDER BY y_pred, engine_id) AS place
FROM newest, model_units WHERE model_name = 'net'
GROUP BY dataset_id, engine_id, last_cycle
