-- Sum of the non-null values per key; null keys form one group.
SELECT k, CAST(sum(v) AS BIGINT) AS total FROM pairs GROUP BY k
