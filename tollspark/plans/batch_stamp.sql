-- Batch start of every answered bulk or sync key: earliest capture of the
-- batch in milliseconds, its Panama wall-clock time, label and ISO text.
WITH accepted AS (
  SELECT * FROM lookup_requests
  WHERE keys IS NOT NULL AND len(keys) > 0 AND (mode = 'bulk' OR (mode = 'sync' AND len(keys) <= 5))),
k AS (SELECT request_id, mode, unnest(range(len(keys))) AS p FROM accepted),
kb AS (SELECT request_id, p AS pos, CASE WHEN mode = 'bulk' THEN p // 5 + 1 ELSE 1 END AS batch_no FROM k),
r AS (SELECT kb.request_id, kb.pos, kb.batch_no, x.captured_at
      FROM kb JOIN lookup_responses x ON x.request_id = kb.request_id AND x.pos = kb.pos),
b AS (SELECT request_id, batch_no, date_trunc('millisecond', min(captured_at)) AS inicio_utc FROM r GROUP BY ALL),
s AS (SELECT DISTINCT r.request_id, r.pos, r.batch_no, b.inicio_utc,
             (b.inicio_utc AT TIME ZONE 'UTC') - INTERVAL 5 HOUR AS fecha_consulta
      FROM r JOIN b USING (request_id, batch_no))
SELECT request_id, CAST(pos AS INTEGER) AS pos, CAST(batch_no AS INTEGER) AS batch_no, inicio_utc, fecha_consulta,
       strftime(fecha_consulta, '%H:%M') AS hora_ejecucion,
       strftime(fecha_consulta, '%Y-%m-%dT%H:%M:%S.%g') || '-05:00' AS fecha_iso
FROM s
