-- The ten words of each file with the highest TF-IDF; words found in every file are left out.
WITH words AS (
    SELECT file_name, lower(unnest(regexp_extract_all(line, '[\p{L}\p{M}\p{N}]+'))) AS word FROM text_lines
),
counts AS (SELECT file_name, word, count(*) AS cnt FROM words GROUP BY ALL),
spread AS (SELECT word, count(*) AS n_files FROM counts GROUP BY word),
scored AS (
    SELECT *, round(cnt * ln((SELECT count(DISTINCT file_name) FROM text_lines) / n_files), 6) AS score
    FROM counts JOIN spread USING (word)
    WHERE n_files < (SELECT count(DISTINCT file_name) FROM text_lines)
)
SELECT file_name, word, cnt, n_files, score,
    row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word) AS rnk
FROM scored
QUALIFY rnk <= 10
