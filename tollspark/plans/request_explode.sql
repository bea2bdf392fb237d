-- One row per key of every accepted request, NULL keys kept.
WITH accepted AS (
  SELECT * FROM lookup_requests
  WHERE keys IS NOT NULL AND len(keys) > 0
    AND NOT (mode = 'sync' AND len(keys) > 5)
    AND NOT (mode = 'single' AND (keys[1] IS NULL
             OR regexp_replace(keys[1], '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') = '')))
SELECT request_id, mode, CAST(p AS INTEGER) AS pos, keys[p + 1] AS lookup_key
FROM (SELECT request_id, mode, keys, unnest(range(len(keys))) AS p FROM accepted)
