-- uses: scores
SELECT DISTINCT run_id, feature,
       CASE WHEN regexp_matches(name, 'sensor') THEN 'sensor_measurements'
            WHEN regexp_matches(name, 'opset|setting') THEN 'operational_settings'
            WHEN regexp_matches(name, 'cycle|time') THEN 'temporal_features'
            WHEN regexp_matches(name, 'mean|std|rolling') THEN 'statistical_features'
            WHEN regexp_matches(name, 'health|degradation') THEN 'domain_features'
            ELSE 'sensor_measurements' END AS category
FROM (
    SELECT *, translate(feature, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM scores)
