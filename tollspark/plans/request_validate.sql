-- Reject reason of every request; blanks are the JavaScript trim set.
SELECT request_id, mode, CAST(len(keys) AS INTEGER) AS n_keys, motivo IS NULL AS aceptada, motivo
FROM (SELECT *,
             CASE WHEN keys IS NULL OR len(keys) = 0 THEN 'missing_keys'
                  WHEN mode = 'sync' AND len(keys) > 5 THEN 'too_many_plates'
                  WHEN mode = 'single'
                       AND (keys[1] IS NULL
                            OR regexp_replace(keys[1], '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') = '')
                       THEN 'invalid_plate' END AS motivo
      FROM lookup_requests)
