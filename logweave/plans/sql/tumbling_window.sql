-- Every stored record with its minute window.
SELECT *, make_timestamptz((epoch_us("timestamp") // 60000000) * 60000000) AS window_start, make_timestamptz((epoch_us("timestamp") // 60000000) * 60000000) + INTERVAL 60 SECOND AS window_end FROM central_logs
