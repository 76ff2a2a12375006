-- Each cycle's inputs under each kind of scaler, as a list in input order.
-- uses: scalers
SELECT kind, dataset_id, split, engine_id, cycle_no, rul,
       list((x - center) / spread ORDER BY slot) AS z
FROM input_values JOIN scalers USING (feature)
GROUP BY ALL
