-- The 10 most frequent tokens, ranked from 1.
-- Tokens: split on ' '; '' gives [''], only spaces give [], trailing empties drop.
WITH toks AS (
    SELECT line_id, file_name, line_no,
        CASE WHEN line = '' THEN ['']
         WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(line, ' '), ' ') END AS t
    FROM text_lines
),
w AS (SELECT unnest(t) AS word FROM toks),
c AS (SELECT word, count(*) AS cnt FROM w GROUP BY word),
r AS (SELECT row_number() OVER (ORDER BY cnt DESC, word) AS rnk, word, cnt FROM c)
SELECT rnk, word, cnt FROM r WHERE rnk <= 10 ORDER BY rnk
