-- uses: fleet
SELECT * FROM fleet
QUALIFY dense_rank() OVER (PARTITION BY dataset_id, split ORDER BY engine_id)
    <= if(split = 'train', 100, 50)
