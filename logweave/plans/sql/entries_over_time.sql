-- Per-project entries per minute of storage-bucket logs.
SELECT project_id, make_timestamptz((epoch_us("timestamp") // 60000000) * 60000000) AS window_start, make_timestamptz((epoch_us("timestamp") // 60000000) * 60000000) + INTERVAL 60 SECOND AS window_end, count(*) AS entries
FROM central_logs WHERE resource_type = 'gcs_bucket' GROUP BY 1, 2, 3
