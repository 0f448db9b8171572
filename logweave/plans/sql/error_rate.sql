-- Errors, total and error rate per project and minute.
SELECT project_id, make_timestamptz((epoch_us("timestamp") // 60000000) * 60000000) AS window_start, make_timestamptz((epoch_us("timestamp") // 60000000) * 60000000) + INTERVAL 60 SECOND AS window_end,
       count(*) FILTER (WHERE (CASE upper(trim(severity, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) WHEN 'DEBUG' THEN 1 WHEN 'INFO' THEN 2 WHEN 'NOTICE' THEN 3 WHEN 'WARNING' THEN 4 WHEN 'ERROR' THEN 5 WHEN 'CRITICAL' THEN 6 WHEN 'ALERT' THEN 7 WHEN 'EMERGENCY' THEN 8 ELSE 0 END) >= 5) AS errors, count(*) AS total,
       (count(*) FILTER (WHERE (CASE upper(trim(severity, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) WHEN 'DEBUG' THEN 1 WHEN 'INFO' THEN 2 WHEN 'NOTICE' THEN 3 WHEN 'WARNING' THEN 4 WHEN 'ERROR' THEN 5 WHEN 'CRITICAL' THEN 6 WHEN 'ALERT' THEN 7 WHEN 'EMERGENCY' THEN 8 ELSE 0 END) >= 5)) / count(*) AS error_rate
FROM central_logs GROUP BY 1, 2, 3
