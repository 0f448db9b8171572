-- Each call's message with the 1,000-character cut.
SELECT DISTINCT call_id,
       CASE WHEN length(message) > 1000 THEN substr(message, 1, 1000) || '...[TRUNCATED]' ELSE message END AS message_out,
       coalesce(length(message) > 1000, false) AS truncated
FROM app_log_calls
