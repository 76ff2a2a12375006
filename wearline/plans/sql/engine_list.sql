SELECT *, row_number() OVER (PARTITION BY dataset_id, split ORDER BY engine_id) AS place
FROM (SELECT DISTINCT dataset_id, split, engine_id FROM readings WHERE engine_id IS NOT NULL)
