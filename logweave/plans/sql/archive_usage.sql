-- Archive objects, bytes and entries per project, day and storage class.
SELECT source_project, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS created_date, storage_class,
       count(*) AS objects, sum(size_bytes)::BIGINT AS bytes, coalesce(sum(entry_count), 0)::BIGINT AS entries,
       count(*) FILTER (WHERE entry_count IS NULL) AS uncounted, count(*) FILTER (WHERE size_bytes = 0) AS empty_objects
FROM archive_objects GROUP BY 1, 2, 3
