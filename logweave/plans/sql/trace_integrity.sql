-- Malformed trace and span ids, and traces naming another project.
WITH t AS (
  SELECT project_id, trace_id, span_id,
         regexp_full_match(trace_id, 'projects/[^/]+/traces/[0-9a-f]{32}') AS ok,
         regexp_extract(trace_id, '^projects/([^/]+)/traces/', 1) AS p
  FROM central_logs
)
SELECT project_id, count(*) AS rows, count(trace_id) AS traced,
       count(*) FILTER (WHERE trace_id IS NOT NULL AND NOT ok) AS bad_traces,
       count(*) FILTER (WHERE ok AND (project_id IS NULL OR p <> project_id)) AS foreign_traces,
       count(*) FILTER (WHERE span_id IS NOT NULL AND NOT regexp_full_match(span_id, '[0-9a-f]{16}')) AS bad_spans
FROM t GROUP BY project_id
