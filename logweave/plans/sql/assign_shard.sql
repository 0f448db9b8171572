-- Shard, table name and row load of each distinct project.
SELECT project_id, (('0x' || substr(md5(coalesce(project_id, '')), 1, 8))::BIGINT % 4 + 1)::INTEGER AS shard, 'real_time_logs_shard_' || (('0x' || substr(md5(coalesce(project_id, '')), 1, 8))::BIGINT % 4 + 1)::INTEGER AS table_name, count(*) AS rows
FROM central_logs GROUP BY project_id
