-- uses: engine_windows, model_units
WITH newest AS (
    SELECT dataset_id, split, engine_id, max(cycle_no) AS last_cycle, arg_max(up_to, cycle_no) AS x
    FROM engine_windows WHERE list_count(up_to) = 325 GROUP BY ALL
), units AS (
    SELECT *, raw_bias + list_dot_product(raw_kernel, x) AS a, if(a > 0, out_weight, 0) AS slope
    FROM newest, model_units WHERE model_name = 'net'
), cells AS (
    SELECT dataset_id, split, engine_id, cell // 13 AS step_no, cell % 13 AS slot, abs(sum(slope * weight)) AS g
    FROM (SELECT dataset_id, split, engine_id, slope, unnest(kernel) AS weight, unnest(range(325)) AS cell
          FROM units)
    GROUP BY ALL
), means AS (
    SELECT dataset_id, split, engine_id, slot, step_no, avg(g) AS g
    FROM cells GROUP BY dataset_id, split, engine_id, GROUPING SETS (slot, step_no)
)
SELECT *
FROM (SELECT DISTINCT request_id, dataset_id, lower(split) AS split, engine_id FROM engine_requests)
JOIN (SELECT dataset_id, split, engine_id, last_cycle, any_value(out_bias) + sum(slope * a) AS y_pred
      FROM units GROUP BY ALL) USING (dataset_id, split, engine_id)
JOIN (SELECT dataset_id, split, engine_id,
             list(g ORDER BY slot) FILTER (slot IS NOT NULL) AS feature_contributions,
             list(g ORDER BY step_no) FILTER (step_no IS NOT NULL) AS step_importance
      FROM means GROUP BY ALL) USING (dataset_id, split, engine_id)
