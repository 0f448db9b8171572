-- Daily rows, share, message bytes and projects per shard.
WITH s AS (
  SELECT (('0x' || substr(md5(coalesce(project_id, '')), 1, 8))::BIGINT % 4 + 1)::INTEGER AS shard, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS log_date, count(*) AS rows,
         coalesce(sum(octet_length(encode(message))), 0)::BIGINT AS message_bytes,
         count(DISTINCT coalesce(project_id, chr(0) || 'null')) AS projects
  FROM central_logs GROUP BY 1, 2
)
SELECT shard, log_date, rows, rows / sum(rows) OVER (PARTITION BY log_date) AS day_share, message_bytes, projects FROM s
