-- Shard 3 over 2024-02-01 to 2024-02-07.
SELECT "timestamp", severity, message, resource_type, project_id, trace_id, span_id, labels, resource_name,
       source_location, ingestion_time, pipeline_version
FROM central_logs
WHERE (('0x' || substr(md5(coalesce(project_id, '')), 1, 8))::BIGINT % 4 + 1)::INTEGER = 3 AND CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2024-02-01' AND DATE '2024-02-07'
