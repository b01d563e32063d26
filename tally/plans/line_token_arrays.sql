-- Per line: its 3 largest tokens by code point, and its tokens plus '<eol>'.
-- Tokens: split on ' '; '' gives [''], only spaces give [], trailing empties drop.
WITH toks AS (
    SELECT line_id, file_name, line_no,
        CASE WHEN line = '' THEN ['']
         WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(line, ' '), ' ') END AS t
    FROM text_lines
),
x AS (SELECT line_id, t FROM toks)
SELECT line_id, list_slice(list_reverse_sort(t), 1, 3) AS top_words, list_append(t, '<eol>') AS extended FROM x
