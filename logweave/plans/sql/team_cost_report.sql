-- Monthly messages, bytes and estimated cost per owning team, each msg_id once.
WITH m AS (
  SELECT DISTINCT msg_id, source_project, octet_length(data) AS size,
         CAST(date_trunc('month', publish_time AT TIME ZONE 'UTC') AS DATE) AS month
  FROM log_messages
)
SELECT month, team, count(DISTINCT source_project) AS projects, count(*) AS messages, sum(size)::BIGINT AS bytes,
       560.0::DOUBLE * sum(size) / day(last_day(month)) / 1e12 AS cost_usd
FROM m LEFT JOIN log_sources s ON s.project_id = m.source_project
GROUP BY month, team
