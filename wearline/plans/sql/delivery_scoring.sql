-- uses: delivered_inputs
WITH windows AS (
    SELECT *, flatten(list(scaled_inputs) OVER (
        PARTITION BY dataset_id, split, engine_id ORDER BY cycle_no ROWS 24 PRECEDING)) AS z
    FROM delivered_inputs
), predictions AS (
    SELECT dataset_id, split, engine_id, cycle_no,
           any_value(out_bias) + sum(out_weights[u] * greatest(
               biases[u] + list_dot_product(weights[325 * u - 324 : 325 * u], [v FOR v IN z]), 0)) AS y_pred
    FROM (SELECT * FROM windows WHERE list_count(z) = 325),
         (SELECT *, generate_subscripts(biases, 1) AS u FROM saved_models WHERE model_name = 'net')
    GROUP BY ALL
)
SELECT * FROM delivered_inputs LEFT JOIN predictions USING (dataset_id, split, engine_id, cycle_no)
