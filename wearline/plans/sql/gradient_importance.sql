-- uses: test_gradients
SELECT model_name, feature, importance,
       row_number() OVER (PARTITION BY model_name ORDER BY importance DESC, slot)::INT AS place
FROM (SELECT model_name, slot, avg(g) AS importance FROM test_gradients GROUP BY ALL)
JOIN (SELECT DISTINCT slot, feature FROM input_values) USING (slot)
