-- All metrics per model (engine is null) and per model and engine.
-- uses: scored
WITH grouped AS (
    SELECT *, unnest([NULL, {dataset_id: dataset_id, split: split, engine_id: engine_id}]) AS engine
    FROM scored
), ordered AS (
    SELECT *, row_number() OVER w - 1 AS pos, lag(e) OVER w AS e_before,
           y_true - lag(y_true) OVER w AS d_true, y_pred - lag(y_pred) OVER w AS d_pred,
           (rank() OVER by_true + count(*) OVER by_true) / 2 AS rank_true,
           (rank() OVER by_pred + count(*) OVER by_pred) / 2 AS rank_pred,
           e - avg(e) OVER (PARTITION BY model_name, engine) AS c
    FROM grouped
    WINDOW w AS (PARTITION BY model_name, engine ORDER BY dataset_id, split, engine_id, cycle_no),
           by_true AS (PARTITION BY model_name, engine ORDER BY y_true),
           by_pred AS (PARTITION BY model_name, engine ORDER BY y_pred)
), aggregated AS (
    SELECT model_name, engine, count(*) AS n, sqrt(avg(e * e)) AS rmse, avg(e * e) AS mse,
           avg(abs(e)) AS mae,
           coalesce(100 * avg(abs(e / nullif(y_true, 0))), 'inf'::DOUBLE) AS mape,
           if(min(y_true) = max(y_true), (max(abs(e)) = 0)::DOUBLE, 1 - mse / var_pop(y_true)) AS r2,
           max(abs(e)) AS max_error,
           if(min(y_true) < max(y_true), 1 - var_pop(e) / var_pop(y_true), NULL) AS explained_variance,
           avg(e) AS mean_error, stddev_pop(e) AS std_error, median(e) AS median_error,
           if(min(e) < max(e), avg(c ** 3) / avg(c ** 2) ** 1.5, NULL) AS error_skewness,
           if(min(e) < max(e), avg(c ** 4) / avg(c ** 2) ** 2 - 3, NULL) AS error_kurtosis,
           quantile_cont(e, 0.75) - quantile_cont(e, 0.25) AS error_iqr,
           coalesce(avg(if(e < 0, exp(e / 10), NULL)), 1) AS early_prediction_score,
           coalesce(avg(if(e > 0, tanh(e / 10), NULL)), 0) AS conservative_score,
           CASE WHEN min(d_true) < max(d_true) AND min(d_pred) < max(d_pred)
                    THEN greatest(corr(d_true, d_pred), 0)
                WHEN min(d_true) = max(d_true) AND min(d_pred) = max(d_pred) THEN 1
                ELSE 0 END AS degradation_tracking_score,
           coalesce(min(pos) FILTER (abs(e) / nullif(y_true, 0) < 0.1), 0) / n AS prognostic_horizon,
           if(bool_or(y_true + 1e-8 = 0), NULL, 1 / nullif(1 + avg(abs(e) / (y_true + 1e-8)), 0))
               AS alpha_lambda,
           min(y_true) < max(y_true) AND min(y_pred) < max(y_pred) AS both_vary,
           if(both_vary, corr(y_true, y_pred), NULL) AS pearson_correlation,
           if(both_vary, corr(rank_true, rank_pred), NULL) AS spearman_correlation,
           if(count(DISTINCT e_before) > 1 AND count(DISTINCT e) FILTER (pos > 0) > 1,
              corr(e, e_before), 0) AS error_autocorrelation
    FROM ordered GROUP BY model_name, engine
), tested AS (
    SELECT *, if(n >= 8, n::DOUBLE, NULL) AS m,
           error_skewness * sqrt((m + 1) * (m + 3) / (6 * (m - 2))) AS y,
           3 * (m * m + 27 * m - 70) * (m + 1) * (m + 3) / ((m - 2) * (m + 5) * (m + 7) * (m + 9)) AS b,
           sqrt(2 * (b - 1)) - 1 AS w2,
           asinh(y / sqrt(2 / (w2 - 1))) / sqrt(ln(w2) / 2) AS z_skew,
           (error_kurtosis + 3 - 3 * (m - 1) / (m + 1))
               / sqrt(24 * m * (m - 2) * (m - 3) / ((m + 1) ** 2 * (m + 3) * (m + 5))) AS x,
           6 * (m * m - 5 * m + 2) / ((m + 7) * (m + 9))
               * sqrt(6 * (m + 3) * (m + 5) / (m * (m - 2) * (m - 3))) AS s,
           6 + 8 / s * (2 / s + sqrt(1 + 4 / (s * s))) AS a,
           (1 - 2 / (9 * a) - cbrt((1 - 2 / a) / (1 + x * sqrt(2 / (a - 4))))) / sqrt(2 / (9 * a))
               AS z_kurtosis
    FROM aggregated
)
SELECT *, exp(-(z_skew ** 2 + z_kurtosis ** 2) / 2) AS normality_pvalue FROM tested
