-- HH:MM label and ISO local text of every capture.
SELECT request_id, pos, attempt, strftime(local, '%H:%M') AS etiqueta,
       strftime(local, '%Y-%m-%dT%H:%M:%S.%g') || '-05:00' AS iso
FROM (SELECT DISTINCT request_id, pos, attempt,
             date_trunc('millisecond', captured_at AT TIME ZONE 'UTC') - INTERVAL 5 HOUR AS local
      FROM lookup_responses)
