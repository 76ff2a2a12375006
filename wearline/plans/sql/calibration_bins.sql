-- uses: calibration
SELECT * FROM calibration
