-- Entries of 2024-03-01..07 whose message contains 'declined', ignoring case.
SELECT "timestamp", severity, message, resource_type, project_id, trace_id, span_id, labels, resource_name,
       source_location, ingestion_time, pipeline_version
FROM central_logs
WHERE CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-07' AND contains(lower(message), 'declined')
