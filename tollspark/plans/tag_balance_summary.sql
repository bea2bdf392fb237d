-- Totals over captured tag pages; the mean is per positive balance.
WITH pages AS (
  SELECT CASE WHEN body_text IS NULL OR contains(body_text, 'no válido') OR contains(body_text, 'Error')
                   OR contains(body_text, 'incorrecto') OR NOT regexp_matches(body_text, 'B/\.\d+\.\d+')
              THEN CAST(0 AS DECIMAL(12,2))
              ELSE TRY_CAST(regexp_extract(body_text, 'B/\.(\d+\.\d+)', 1) AS DECIMAL(12,2)) END AS cantidad
  FROM tag_pages),
t AS (SELECT CAST(coalesce(sum(cantidad), 0) AS DECIMAL(14,2)) AS total_saldo,
             count(*) FILTER (WHERE cantidad > 0) AS con_saldo, count(*) AS consultas,
             CAST(coalesce(sum(cantidad), 0) * 100 AS BIGINT) AS c FROM pages),
m AS (SELECT *, CAST(CASE WHEN con_saldo > 0
                          THEN CAST(sign(c) * ((2 * abs(c) + con_saldo) // (2 * con_saldo)) AS DECIMAL(18,0)) * 0.01
                          ELSE 0 END AS DECIMAL(14,2)) AS promedio FROM t)
SELECT total_saldo, con_saldo, consultas, promedio,
       'B/.' || CAST(total_saldo AS VARCHAR) AS total_texto, 'B/.' || CAST(promedio AS VARCHAR) AS promedio_texto
FROM m
