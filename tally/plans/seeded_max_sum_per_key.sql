-- Per key: sum over its shards of max(0, largest v of the key in the shard).
WITH m AS (SELECT k, shard, max(v) AS mv FROM pairs GROUP BY k, shard)
SELECT k, CAST(sum(greatest(coalesce(mv, 0), 0)) AS BIGINT) AS total FROM m GROUP BY k
