-- Records per even slice of 8 by seq, empty slices included.
WITH p AS (SELECT row_number() OVER (ORDER BY seq) - 1 AS pos, count(*) OVER () AS n FROM pairs),
b AS (SELECT ((pos + 1) * 8 - 1) // n AS bucket FROM p)
SELECT r.range AS bucket, count(b.bucket) AS n_rows
FROM range(8) r LEFT JOIN b ON b.bucket = r.range
GROUP BY r.range
