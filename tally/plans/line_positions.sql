-- Every line's 0-based position by file name, line number and line id.
SELECT line_id, row_number() OVER (ORDER BY file_name, line_no, line_id) - 1 AS pos FROM text_lines
