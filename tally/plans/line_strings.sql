-- Per line: code points, 'file:line' label, text before the first space.
SELECT line_id, CAST(length(line) AS BIGINT) AS n_chars,
       file_name || ':' || CAST(line_no AS VARCHAR) AS label,
       split_part(line, ' ', 1) AS first_word
FROM text_lines
