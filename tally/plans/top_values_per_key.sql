-- The 3 largest non-null values of every key, ties by seq.
WITH r AS (
    SELECT k, seq, v, row_number() OVER (PARTITION BY k ORDER BY v DESC, seq) AS rnk
    FROM pairs WHERE v IS NOT NULL
)
SELECT k, seq, v, rnk FROM r WHERE rnk <= 3
