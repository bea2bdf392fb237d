-- Consecutive errors and captcha errors after every session event, counted
-- within islands that start at the last reset.
WITH e AS (SELECT DISTINCT session_id, seq, kind, message FROM session_events),
c AS (SELECT *, kind = 'error' AS err, kind = 'success' AS ok,
             kind = 'error' AND contains(lower(coalesce(message, '')), 'recaptcha')
                            AND contains(lower(coalesce(message, '')), 'inv') AS rc
      FROM e),
i AS (SELECT *,
             max(CASE WHEN ok THEN seq END) OVER w AS island_err,
             max(CASE WHEN ok OR (err AND NOT rc) THEN seq END) OVER w AS island_rc
      FROM c WINDOW w AS (PARTITION BY session_id ORDER BY seq ROWS UNBOUNDED PRECEDING))
SELECT session_id, seq, kind,
       CAST(sum(CAST(err AS INTEGER)) OVER (PARTITION BY session_id, island_err ORDER BY seq
                                             ROWS UNBOUNDED PRECEDING) AS INTEGER) AS errores_consecutivos,
       CAST(sum(CAST(rc AS INTEGER)) OVER (PARTITION BY session_id, island_rc ORDER BY seq
                                            ROWS UNBOUNDED PRECEDING) AS INTEGER) AS recaptcha_consecutivos
FROM i
