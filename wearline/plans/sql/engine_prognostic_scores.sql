-- uses: metric_pack
SELECT model_name, engine.*, n, early_prediction_score, conservative_score,
       degradation_tracking_score, prognostic_horizon, alpha_lambda
FROM metric_pack WHERE engine IS NOT NULL
