-- Records, sum and maximum of the non-null values per key.
SELECT k, count(*) AS n, CAST(sum(v) AS BIGINT) AS total, max(v) AS vmax FROM pairs GROUP BY k
