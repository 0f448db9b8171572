-- Minutes ending five adjacent minutes of a project's error rate above 10%.
WITH b AS (
  SELECT project_id, make_timestamptz((epoch_us("timestamp") // 60000000) * 60000000) AS window_start,
         (count(*) FILTER (WHERE (CASE upper(trim(severity, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) WHEN 'DEBUG' THEN 1 WHEN 'INFO' THEN 2 WHEN 'NOTICE' THEN 3 WHEN 'WARNING' THEN 4 WHEN 'ERROR' THEN 5 WHEN 'CRITICAL' THEN 6 WHEN 'ALERT' THEN 7 WHEN 'EMERGENCY' THEN 8 ELSE 0 END) >= 5)) / count(*) AS error_rate
  FROM central_logs GROUP BY 1, 2
), br AS (
  SELECT *, epoch_us(window_start) // 60000000 AS m FROM b WHERE error_rate > 0.1
), g AS (
  SELECT *, m - row_number() OVER (PARTITION BY project_id ORDER BY m) AS island FROM br
), r AS (
  SELECT *, min(window_start) OVER (PARTITION BY project_id, island) AS run_start,
         m - min(m) OVER (PARTITION BY project_id, island) + 1 AS run_length FROM g
)
SELECT project_id, window_start, window_start + INTERVAL 60 SECOND AS window_end, error_rate, run_start
FROM r WHERE run_length >= 5
