-- Stored rows younger on 2024-03-15 than their environment's retention: 30 days for stg and dev, else 90.
SELECT c.*, (('0x' || substr(md5(coalesce(c.project_id, '')), 1, 8))::BIGINT % 4 + 1)::INTEGER AS shard,
       CAST(c."timestamp" AT TIME ZONE 'UTC' AS DATE) AS log_date
FROM central_logs c LEFT JOIN log_sources s ON s.project_id = c.project_id
WHERE CAST(c."timestamp" AT TIME ZONE 'UTC' AS DATE)
      >= CASE WHEN s.environment IN ('stg', 'dev') THEN DATE '2024-02-14' ELSE DATE '2023-12-16' END
