-- uses: delivered_lines
SELECT * EXCLUDE (line_no, line_text, reason) FROM delivered_lines WHERE reason IS NULL
