-- One row per record, keeping the earliest ingestion time.
SELECT "timestamp", severity, message, resource_type, project_id, trace_id, span_id, labels, resource_name,
       source_location, min(ingestion_time) AS ingestion_time, pipeline_version
FROM central_logs
GROUP BY "timestamp", severity, message, resource_type, project_id, trace_id, span_id, labels, resource_name,
         source_location, pipeline_version
