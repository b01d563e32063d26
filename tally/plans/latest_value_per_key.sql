-- The value of each key's record with the greatest seq, even when null.
SELECT k, v FROM pairs QUALIFY row_number() OVER (PARTITION BY k ORDER BY seq DESC) = 1
