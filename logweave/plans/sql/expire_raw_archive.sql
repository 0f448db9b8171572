-- Raw messages that arrived at least 30 days before 2024-03-01, per source and day.
WITH m AS (
  SELECT DISTINCT msg_id, source_project AS source, octet_length(data) AS size,
         CAST(publish_time AT TIME ZONE 'UTC' AS DATE) AS arrival_date
  FROM log_messages
)
SELECT source, arrival_date, (DATE '2024-03-01' - arrival_date)::INTEGER AS age_days,
       count(*) AS messages, sum(size)::BIGINT AS bytes
FROM m WHERE DATE '2024-03-01' - arrival_date >= 30 GROUP BY ALL
