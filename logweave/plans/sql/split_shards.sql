-- Every stored record tagged with its shard table.
SELECT 'real_time_logs_shard_' || (('0x' || substr(md5(coalesce(project_id, '')), 1, 8))::BIGINT % 4 + 1)::INTEGER AS table_name, "timestamp", severity, message, resource_type, project_id,
       trace_id, span_id, labels, resource_name, source_location, ingestion_time, pipeline_version
FROM central_logs
