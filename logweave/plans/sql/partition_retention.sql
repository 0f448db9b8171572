-- Partitions older than 90 days before 2024-03-15.
SELECT (('0x' || substr(md5(coalesce(project_id, '')), 1, 8))::BIGINT % 4 + 1)::INTEGER AS shard, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS log_date, count(*) AS rows
FROM central_logs WHERE CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) < DATE '2023-12-16' GROUP BY 1, 2
