-- 40000 + sum over shards 0-15 of max(40000, largest v of the shard).
WITH s AS (SELECT range AS shard FROM range(16)),
m AS (SELECT shard, max(v) AS mv FROM pairs GROUP BY shard)
SELECT CAST(40000 + sum(greatest(coalesce(m.mv, 40000), 40000)) AS BIGINT) AS total
FROM s LEFT JOIN m ON m.shard = s.shard
