-- Call times as ISO-8601 UTC text, read back.
SELECT DISTINCT call_id, strftime(called_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') AS iso_text, called_at AS parsed_back
FROM app_log_calls
