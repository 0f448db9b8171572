-- Rows of each shard table; all four shards appear.
WITH per_shard AS (
  SELECT (('0x' || substr(md5(coalesce(project_id, '')), 1, 8))::BIGINT % 4 + 1)::INTEGER AS shard, count(*) AS rows FROM central_logs GROUP BY 1
)
SELECT s.shard::INTEGER AS shard, 'real_time_logs_shard_' || s.shard AS table_name, coalesce(p.rows, 0)::BIGINT AS rows
FROM range(1, 5) AS s(shard) LEFT JOIN per_shard p ON p.shard = s.shard
