-- Ten projects with most entries per day, with their share of the day.
WITH per AS (
  SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS log_date, project_id, count(*) AS entries FROM central_logs GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY log_date ORDER BY entries DESC, project_id ASC NULLS LAST) AS rank,
         entries / sum(entries) OVER (PARTITION BY log_date) AS share
  FROM per
)
SELECT log_date, rank::INTEGER AS rank, project_id, entries, share FROM ranked WHERE rank <= 10
