-- uses: temporal
SELECT * FROM temporal
