-- Acknowledgement of every accepted bulk request.
SELECT request_id AS "requestId", CAST(len(keys) AS INTEGER) AS "totalPlacas",
       CAST(CAST(ceil(3 * len(keys) / 60.0) AS BIGINT) AS VARCHAR) || ' minutos' AS "estimatedTime",
       'processing' AS status
FROM lookup_requests WHERE mode = 'bulk' AND keys IS NOT NULL AND len(keys) > 0
