-- uses: merged_fleet
SELECT * FROM merged_fleet
