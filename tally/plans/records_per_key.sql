-- Records per key.
SELECT k, count(*) AS cnt FROM pairs GROUP BY k
