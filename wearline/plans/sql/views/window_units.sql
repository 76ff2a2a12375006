-- Each complete window with the output and the slope of each unit of each saved model.
-- uses: engine_windows, model_units
SELECT *, raw_bias + list_dot_product(raw_kernel, [v FOR v IN before]) AS a,
       if(a > 0 OR activation = 'identity', out_weight, 0) AS slope
FROM (SELECT * EXCLUDE (up_to) FROM engine_windows WHERE list_count(before) = 325), model_units
