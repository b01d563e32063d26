-- Every token with its 0-based position in its line.
-- Tokens: split on ' '; '' gives [''], only spaces give [], trailing empties drop.
WITH toks AS (
    SELECT line_id, file_name, line_no,
        CASE WHEN line = '' THEN ['']
         WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(line, ' '), ' ') END AS t
    FROM text_lines
),
x AS (SELECT line_id, unnest(range(len(t))) AS pos, unnest(t) AS word FROM toks)
SELECT line_id, CAST(pos AS BIGINT) AS pos, word FROM x
