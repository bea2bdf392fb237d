-- Stored lookups whose own plate text is a key of the accepted plate requests.
WITH accepted AS (
  SELECT * FROM lookup_requests
  WHERE keys IS NOT NULL AND len(keys) > 0
    AND NOT (mode = 'sync' AND len(keys) > 5)
    AND NOT (mode = 'single' AND (keys[1] IS NULL
             OR regexp_replace(keys[1], '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') = ''))),
wanted AS (SELECT DISTINCT keys[p + 1] AS consulta
           FROM (SELECT keys, unnest(range(len(keys))) AS p FROM accepted WHERE mode <> 'tag')
           WHERE keys[p + 1] IS NOT NULL)
SELECT id, vehiculo_id, placa, saldo, adeudado, fecha_consulta, exitosa, hora_ejecucion
FROM lookup_log WHERE placa IN (SELECT consulta FROM wanted)
