-- uses: scalers
SELECT dataset_id, split, engine_id, cycle_no, feature, (x - center) / spread AS scaled,
       if(center IS NULL, NULL, x) AS restored
FROM input_values JOIN scalers USING (feature) WHERE kind = 'minmax'
