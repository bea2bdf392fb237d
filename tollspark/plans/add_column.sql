-- The history already has the batch label column, so it is kept as it is.
SELECT id, hora_ejecucion FROM lookup_log
