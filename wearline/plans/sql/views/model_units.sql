-- Each hidden unit of the saved models, also restated for unscaled windows.
SELECT model_name, activation, out_bias, out_weights[u] AS out_weight,
       weights[325 * u - 324 : 325 * u] AS kernel,
       [kernel[k + 1] / spreads[k % 13 + 1] FOR k IN range(325)] AS raw_kernel,
       biases[u] - list_dot_product(raw_kernel, repeat(centers, 25)) AS raw_bias
FROM (SELECT *, generate_subscripts(biases, 1) AS u FROM saved_models)
