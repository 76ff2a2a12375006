-- uses: metric_pack
SELECT model_name, engine.*, n, normality_pvalue, pearson_correlation, spearman_correlation,
       error_autocorrelation
FROM metric_pack WHERE engine IS NOT NULL
