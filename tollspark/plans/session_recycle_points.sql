-- First event of every session at which each recycling limit was reached.
WITH e AS (SELECT * FROM session_events UNION SELECT * FROM long_session_events),
c AS (SELECT *, kind = 'success' AS ok, kind = 'error' AS err,
             kind = 'error' AND contains(lower(coalesce(message, '')), 'recaptcha')
                            AND contains(lower(coalesce(message, '')), 'inv') AS rc
      FROM e),
i AS (SELECT *, sum(batches_inc) OVER w AS batches, sum(plates_inc) OVER w AS plates,
             (epoch_us(ts) - epoch_us(first_value(ts) OVER w)) // 1000 AS age,
             count(*) FILTER (WHERE ok) OVER w AS err_island,
             count(*) FILTER (WHERE ok OR (err AND NOT rc)) OVER w AS rc_island,
             count(*) OVER (PARTITION BY session_id) - row_number() OVER w AS later
      FROM c WINDOW w AS (PARTITION BY session_id ORDER BY seq)),
r AS (SELECT *, count(*) FILTER (WHERE err) OVER (PARTITION BY session_id, err_island ORDER BY seq) AS errs,
             count(*) FILTER (WHERE rc) OVER (PARTITION BY session_id, rc_island ORDER BY seq) AS rcs
      FROM i),
v AS (SELECT session_id, seq, ts, later, 'max_batches' AS limite, batches AS valor, 3 AS maximo FROM r
      UNION ALL SELECT session_id, seq, ts, later, 'max_plates', plates, 15 FROM r
      UNION ALL SELECT session_id, seq, ts, later, 'max_age_ms', age, 900000 FROM r
      UNION ALL SELECT session_id, seq, ts, later, 'consecutive_errors', errs, 2 FROM r
      UNION ALL SELECT session_id, seq, ts, later, 'consecutive_recaptcha', rcs, 2 FROM r)
SELECT session_id, limite, min(seq) AS seq, arg_min(ts, seq) AS ts, CAST(arg_min(valor, seq) AS BIGINT) AS valor,
       CAST(maximo AS BIGINT) AS maximo, arg_min(later, seq) AS eventos_despues,
       min(seq) = min(min(seq)) OVER (PARTITION BY session_id) AS primero
FROM v WHERE valor >= maximo GROUP BY session_id, limite, maximo
