-- The latest score of each run, method and feature if it is finite, with its place in its method.
SELECT *, row_number() OVER (PARTITION BY run_id, method_name ORDER BY score DESC, feature)::INT AS place
FROM (
    SELECT * FROM importance_scores
    QUALIFY row_number() OVER (PARTITION BY run_id, method_name, feature ORDER BY score_id DESC) = 1)
WHERE isfinite(score)
