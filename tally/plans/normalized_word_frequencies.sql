-- Occurrences per word after Unicode NFC normalisation and lower-casing, with the number of
-- distinct raw tokens merged into each; most frequent first.
-- Tokens: split on ' '; '' gives [''], only spaces give [], trailing empties drop.
WITH toks AS (
    SELECT line_id,
        CASE WHEN line = '' THEN ['']
         WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(line, ' '), ' ') END AS t
    FROM text_lines
),
w AS (SELECT unnest(t) AS word FROM toks),
raw AS (SELECT word, count(*) AS cnt FROM w GROUP BY word)
SELECT lower(nfc_normalize(word)) AS word, CAST(sum(cnt) AS BIGINT) AS cnt, count(*) AS n_spellings
FROM raw
GROUP BY lower(nfc_normalize(word))
ORDER BY cnt DESC, word
