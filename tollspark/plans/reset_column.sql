-- The batch label column dropped and added again empty.
SELECT id, CAST(NULL AS VARCHAR) AS hora_ejecucion FROM lookup_log
