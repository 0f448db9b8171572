-- Archive objects at least 30 days old on 2024-03-01.
SELECT object_name, source_project, created_at, size_bytes,
       (DATE '2024-03-01' - CAST(created_at AT TIME ZONE 'UTC' AS DATE))::INTEGER AS age_days
FROM archive_objects
WHERE DATE '2024-03-01' - CAST(created_at AT TIME ZONE 'UTC' AS DATE) >= 30
