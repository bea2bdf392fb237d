-- Keys of failed bulk batches with no outcome: each key text at the first
-- failed batch holding it, unless a response exists for that text at a
-- position of that batch or an earlier one; once per batch, lowest position.
WITH accepted AS (
  SELECT * FROM lookup_requests WHERE mode = 'bulk' AND keys IS NOT NULL AND len(keys) > 0),
k AS (SELECT request_id, keys, unnest(range(len(keys))) AS p FROM accepted),
bulk AS (SELECT request_id, p AS pos, keys[p + 1] AS lookup_key, p // 5 + 1 AS batch_no FROM k),
fb AS (SELECT DISTINCT request_id, batch_no FROM failed_batches),
in_failed AS (SELECT bulk.* FROM bulk JOIN fb USING (request_id, batch_no)),
first_failed AS (SELECT request_id, lookup_key, min(batch_no) AS batch_no FROM in_failed GROUP BY ALL),
answered AS (
  SELECT b.request_id, b.lookup_key, min(b.batch_no) AS answered_batch
  FROM bulk b SEMI JOIN (SELECT DISTINCT request_id, pos FROM lookup_responses) r
       ON r.request_id = b.request_id AND r.pos = b.pos
  GROUP BY ALL)
SELECT f.request_id, CAST(f.batch_no AS INTEGER) AS batch_no, CAST(min(i.pos) AS INTEGER) AS pos,
       f.lookup_key AS plate, 'Error en lote de procesamiento' AS error
FROM first_failed f
LEFT JOIN answered a ON a.request_id = f.request_id AND a.lookup_key IS NOT DISTINCT FROM f.lookup_key
JOIN in_failed i ON i.request_id = f.request_id AND i.batch_no = f.batch_no
                AND i.lookup_key IS NOT DISTINCT FROM f.lookup_key
WHERE a.answered_batch IS NULL OR a.answered_batch > f.batch_no
GROUP BY f.request_id, f.batch_no, f.lookup_key
