-- Pairs of neighbouring words that occur five times or more, with their lift over chance.
WITH lines AS (
    SELECT list_transform(regexp_extract_all(line, '[\p{L}\p{M}\p{N}]+'), lambda w: lower(w)) AS words FROM text_lines
),
pairs AS (SELECT unnest(list_zip(words[:-2], words[2:])) AS pair FROM lines WHERE len(words) > 1),
counts AS (SELECT pair[1] AS word, pair[2] AS next_word, count(*) AS cnt FROM pairs GROUP BY ALL)
SELECT word, next_word, cnt,
    CAST(cnt AS DOUBLE) * (SELECT CAST(sum(cnt) AS BIGINT) FROM counts) / (CAST(a AS DOUBLE) * b) AS lift
FROM counts
JOIN (SELECT word, sum(cnt) AS a FROM counts GROUP BY word) USING (word)
JOIN (SELECT next_word, sum(cnt) AS b FROM counts GROUP BY next_word) USING (next_word)
WHERE cnt >= 5
