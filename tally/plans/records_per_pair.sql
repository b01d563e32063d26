-- Records per whole (k, v) pair.
SELECT k, v, count(*) AS cnt FROM pairs GROUP BY k, v
