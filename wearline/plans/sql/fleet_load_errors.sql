-- uses: delivered_lines
SELECT file_path, line_no, dataset_id, split, reason, line_text
FROM delivered_lines WHERE reason IS NOT NULL
