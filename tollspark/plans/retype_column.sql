-- The batch label as text of at most five characters (every value fits).
SELECT id, CAST(hora_ejecucion AS VARCHAR) AS hora_ejecucion FROM lookup_log
