-- uses: scalers
SELECT * FROM scalers
