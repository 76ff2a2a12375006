-- uses: fleet
SELECT request_id, fleet.*
FROM (SELECT DISTINCT request_id, dataset_id, lower(split) AS split, engine_id FROM engine_requests)
JOIN fleet USING (dataset_id, split, engine_id)
