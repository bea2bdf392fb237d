-- Capture time as Panama wall-clock time (UTC minus five hours), in milliseconds.
SELECT DISTINCT request_id, pos, attempt, captured_at,
       date_trunc('millisecond', captured_at AT TIME ZONE 'UTC') - INTERVAL 5 HOUR AS local
FROM lookup_responses
