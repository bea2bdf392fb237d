-- Batch number, position in batch and batch length of every accepted key.
WITH accepted AS (
  SELECT * FROM lookup_requests
  WHERE keys IS NOT NULL AND len(keys) > 0
    AND NOT (mode = 'sync' AND len(keys) > 5)
    AND NOT (mode = 'single' AND (keys[1] IS NULL
             OR regexp_replace(keys[1], '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') = ''))),
keys AS (SELECT request_id, mode, keys, len(keys) AS n, unnest(range(len(keys))) AS p FROM accepted)
SELECT request_id, CAST(p AS INTEGER) AS pos, keys[p + 1] AS lookup_key,
       CAST(CASE WHEN mode = 'bulk' THEN p // 5 + 1 WHEN mode = 'sync' THEN 1 ELSE p + 1 END AS INTEGER) AS batch_no,
       CAST(CASE WHEN mode = 'bulk' THEN p % 5 WHEN mode = 'sync' THEN p ELSE 0 END AS INTEGER) AS batch_pos,
       CAST(CASE WHEN mode = 'bulk' THEN least(5, n - (p // 5) * 5) WHEN mode = 'sync' THEN n ELSE 1 END
            AS INTEGER) AS batch_len
FROM keys
