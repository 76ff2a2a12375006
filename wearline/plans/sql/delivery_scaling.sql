-- uses: delivered_inputs
SELECT * FROM delivered_inputs
