-- Occurrences of every token over all lines of all documents.
-- Tokens: split on ' '; '' gives [''], only spaces give [], trailing empties drop.
WITH lines AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL),
toks AS (SELECT CASE WHEN line = '' THEN ['']
         WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(line, ' '), ' ') END AS t FROM lines),
w AS (SELECT unnest(t) AS word FROM toks)
SELECT word, count(*) AS cnt FROM w GROUP BY word ORDER BY cnt DESC, word
