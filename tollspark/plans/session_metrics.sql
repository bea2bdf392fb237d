-- Counters of every browser session, in seq order.
WITH e AS (SELECT DISTINCT * FROM session_events),
c AS (SELECT *, kind = 'error' AS err, kind = 'success' AS ok,
             CASE WHEN contains(lower(coalesce(message, '')), 'recaptcha')
                       AND contains(lower(coalesce(message, '')), 'inv') THEN 'recaptcha_invalid'
                  WHEN contains(lower(coalesce(message, '')), 'navigation')
                       OR contains(lower(coalesce(message, '')), 'timeout')
                       OR contains(lower(coalesce(message, '')), 'networkidle') THEN 'navigation'
                  ELSE 'generic' END AS tipo
      FROM e),
r AS (SELECT session_id, max(seq) FILTER (WHERE ok) AS last_ok,
             max(seq) FILTER (WHERE ok OR (err AND tipo <> 'recaptcha_invalid')) AS last_reset,
             max(seq) FILTER (WHERE err) AS last_err
      FROM c GROUP BY session_id)
SELECT c.session_id,
       CAST(sum(plates_inc) AS BIGINT) AS placas_procesadas,
       CAST(sum(batches_inc) AS BIGINT) AS lotes_procesados,
       count(*) FILTER (WHERE kind = 'restart') AS reinicios,
       arg_max(ts, seq) AS ultimo_uso,
       arg_max(placa, seq) FILTER (WHERE (ok OR err) AND placa IS NOT NULL) AS ultima_placa,
       CASE WHEN coalesce(r.last_ok, -1) < r.last_err THEN arg_max(tipo, seq) FILTER (WHERE err) END
         AS ultimo_error_tipo,
       CASE WHEN coalesce(r.last_ok, -1) < r.last_err THEN arg_max(message, seq) FILTER (WHERE err) END
         AS ultimo_error_mensaje,
       CAST(count(*) FILTER (WHERE err AND seq > coalesce(r.last_ok, -1)) AS INTEGER) AS errores_consecutivos,
       CAST(count(*) FILTER (WHERE err AND tipo = 'recaptcha_invalid' AND seq > coalesce(r.last_reset, -1))
            AS INTEGER) AS recaptcha_consecutivos
FROM c JOIN r USING (session_id)
GROUP BY c.session_id, r.last_ok, r.last_err, r.last_reset
