-- What became of every requested key of the accepted requests.
WITH accepted AS (
  SELECT * FROM lookup_requests
  WHERE keys IS NOT NULL AND len(keys) > 0
    AND NOT (mode = 'sync' AND len(keys) > 5)
    AND NOT (mode = 'single' AND (keys[1] IS NULL
             OR regexp_replace(keys[1], '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') = ''))),
k AS (SELECT request_id, mode, keys, finished_at, fatal_error, unnest(range(len(keys))) AS p FROM accepted),
seen AS (SELECT request_id, pos, count(DISTINCT attempt) AS n FROM lookup_responses GROUP BY ALL),
fb AS (SELECT DISTINCT request_id, batch_no FROM failed_batches)
SELECT k.request_id, CAST(k.p AS INTEGER) AS pos, k.keys[k.p + 1] AS lookup_key,
       CASE WHEN s.n IS NOT NULL THEN 'respondida'
            WHEN k.mode = 'bulk' AND fb.request_id IS NOT NULL THEN 'lote_fallido'
            WHEN k.finished_at IS NULL THEN 'pendiente'
            WHEN k.fatal_error IS NOT NULL THEN 'abortada'
            ELSE 'perdida' END AS estado,
       CAST(coalesce(s.n, 0) AS INTEGER) AS intentos
FROM k LEFT JOIN seen s ON s.request_id = k.request_id AND s.pos = k.p
LEFT JOIN fb ON fb.request_id = k.request_id AND fb.batch_no = k.p // 5 + 1
