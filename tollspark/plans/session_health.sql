-- Recycling limits reached after every session event (default policy).
WITH e AS (SELECT DISTINCT session_id, seq, ts, kind, message, plates_inc, batches_inc FROM session_events),
c AS (SELECT *, kind = 'error' AS err, kind = 'success' AS ok,
             kind = 'error' AND contains(lower(coalesce(message, '')), 'recaptcha')
                            AND contains(lower(coalesce(message, '')), 'inv') AS rc
      FROM e),
i AS (SELECT *,
             max(CASE WHEN ok THEN seq END) OVER w AS island_err,
             max(CASE WHEN ok OR (err AND NOT rc) THEN seq END) OVER w AS island_rc,
             sum(batches_inc) OVER w AS batches, sum(plates_inc) OVER w AS plates,
             first_value(ts) OVER w AS t0
      FROM c WINDOW w AS (PARTITION BY session_id ORDER BY seq ROWS UNBOUNDED PRECEDING)),
s AS (SELECT session_id, seq, batches, plates, (epoch_us(ts) - epoch_us(t0)) // 1000 AS age,
             sum(CAST(err AS INTEGER)) OVER (PARTITION BY session_id, island_err ORDER BY seq
                                              ROWS UNBOUNDED PRECEDING) AS errs,
             sum(CAST(rc AS INTEGER)) OVER (PARTITION BY session_id, island_rc ORDER BY seq
                                             ROWS UNBOUNDED PRECEDING) AS rcs
      FROM i),
l AS (SELECT session_id, seq,
             list_filter([CASE WHEN batches >= 3 THEN 'max_batches:' || batches || '/3' END,
                          CASE WHEN plates >= 15 THEN 'max_plates:' || plates || '/15' END,
                          CASE WHEN age >= 900000 THEN 'max_age_ms:' || age || '/900000' END,
                          CASE WHEN errs >= 2 THEN 'consecutive_errors:' || errs || '/2' END,
                          CASE WHEN rcs >= 2 THEN 'consecutive_recaptcha:' || rcs || '/2' END],
                         lambda x: x IS NOT NULL) AS lim
      FROM s)
SELECT session_id, seq, CAST(to_json(lim) AS VARCHAR) AS limites, len(lim) > 0 AS reciclar FROM l
