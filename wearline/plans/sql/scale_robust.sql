-- uses: scaled_fleet
SELECT dataset_id, split, engine_id, cycle_no, z[1] AS cycle_scaled, z[2] AS opset1, z[3] AS opset2,
       z[4] AS opset3, z[5] AS sensor2, z[6] AS sensor3, z[7] AS sensor4, z[8] AS sensor7,
       z[9] AS sensor8, z[10] AS sensor11, z[11] AS sensor12, z[12] AS sensor15, z[13] AS sensor20, rul
FROM scaled_fleet WHERE kind = 'robust'
