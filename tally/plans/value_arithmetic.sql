-- v + shard, v * 100 and the larger of v and 0; null v gives nulls.
SELECT seq, v + shard AS added, v * 100 AS scaled,
       CASE WHEN v IS NULL THEN NULL ELSE greatest(v, 0) END AS floored
FROM pairs
