-- Error class of every distinct session error event.
SELECT DISTINCT session_id, seq,
       CASE WHEN contains(lower(coalesce(message, '')), 'recaptcha')
                 AND contains(lower(coalesce(message, '')), 'inv') THEN 'recaptcha_invalid'
            WHEN contains(lower(coalesce(message, '')), 'navigation')
                 OR contains(lower(coalesce(message, '')), 'timeout')
                 OR contains(lower(coalesce(message, '')), 'networkidle') THEN 'navigation'
            ELSE 'generic' END AS tipo
FROM session_events WHERE kind = 'error'
