-- uses: live_units
WITH alerts AS (
    SELECT dataset_id, engine_id, cycle_no, any_value(out_bias) + sum(slope * a) AS y_pred, ready_at,
           list({slope: slope, kernel: kernel}) AS units
    FROM live_units GROUP BY dataset_id, engine_id, cycle_no, ready_at, ready_no HAVING y_pred < 30
    QUALIFY row_number() OVER (PARTITION BY dataset_id, engine_id ORDER BY ready_no, cycle_no) = 1
)
SELECT dataset_id, engine_id, cycle_no AS alert_cycle, y_pred, ready_at AS raised_at,
       [list_avg([abs(list_sum([u.slope * u.kernel[13 * s + i + 1] FOR u IN units])) FOR s IN range(25)])
        FOR i IN range(13)] AS feature_contributions
FROM alerts
