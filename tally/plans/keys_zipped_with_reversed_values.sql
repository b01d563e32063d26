-- The i-th key by seq ascending with the i-th value by seq descending.
WITH a AS (SELECT row_number() OVER (ORDER BY seq) - 1 AS pos, k FROM pairs),
b AS (SELECT row_number() OVER (ORDER BY seq DESC) - 1 AS pos, v FROM pairs)
SELECT a.pos, a.k, b.v FROM a JOIN b ON a.pos = b.pos
