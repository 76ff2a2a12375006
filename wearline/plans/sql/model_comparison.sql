-- uses: metric_pack
SELECT model_name, n, rmse, mse, mae, mape, r2, max_error, explained_variance, mean_error, std_error,
       median_error, error_skewness, error_kurtosis, error_iqr, early_prediction_score,
       conservative_score, degradation_tracking_score, prognostic_horizon, alpha_lambda,
       normality_pvalue, pearson_correlation, spearman_correlation, error_autocorrelation
FROM metric_pack WHERE engine IS NULL
