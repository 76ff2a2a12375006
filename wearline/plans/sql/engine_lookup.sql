-- uses: fleet
SELECT * EXCLUDE (dataset_id, split, engine_id)
FROM fleet WHERE dataset_id = 1 AND split = 'train' AND engine_id = 50
