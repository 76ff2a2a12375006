-- uses: series_statistics
SELECT * FROM series_statistics
