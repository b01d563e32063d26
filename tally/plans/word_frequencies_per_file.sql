-- Occurrences of each token within each file.
-- Tokens: split on ' '; '' gives [''], only spaces give [], trailing empties drop.
WITH toks AS (
    SELECT line_id, file_name, line_no,
        CASE WHEN line = '' THEN ['']
         WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(line, ' '), ' ') END AS t
    FROM text_lines
),
w AS (SELECT file_name, unnest(t) AS word FROM toks)
SELECT file_name, word, count(*) AS cnt FROM w GROUP BY file_name, word
