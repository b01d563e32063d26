-- Every record's position by seq and its slice of 8 even slices.
WITH p AS (SELECT seq, row_number() OVER (ORDER BY seq) - 1 AS pos, count(*) OVER () AS n FROM pairs)
SELECT seq, pos, ((pos + 1) * 8 - 1) // n AS bucket FROM p
