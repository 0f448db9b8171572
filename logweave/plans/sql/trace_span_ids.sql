-- Repeatable trace path and span id per call.
SELECT DISTINCT call_id, 'projects/' || coalesce(project_id, 'None') || '/traces/' || md5(call_id::VARCHAR) AS trace,
       substr(md5(call_id::VARCHAR), 1, 16) AS span_id
FROM app_log_calls
