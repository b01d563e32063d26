-- Each record with the code-point length of its key and the constant 1.
SELECT seq, CAST(length(k) AS BIGINT) AS key_len, k, CAST(1 AS INTEGER) AS one FROM pairs
