-- Rows and time bounds per (shard, day) partition.
SELECT (('0x' || substr(md5(coalesce(project_id, '')), 1, 8))::BIGINT % 4 + 1)::INTEGER AS shard, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS log_date, count(*) AS rows, min("timestamp") AS min_ts, max("timestamp") AS max_ts
FROM central_logs GROUP BY 1, 2
