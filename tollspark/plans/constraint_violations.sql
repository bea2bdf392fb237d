-- Every (table, rule, row) that breaks a declared rule of the stored tables.
SELECT 'vehicles' AS tabla, 'primary_key' AS regla, 'id' AS columna, CAST(id AS VARCHAR) AS fila
FROM vehicles WHERE id IS NULL OR id IN (SELECT id FROM vehicles GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'lookup_log', 'primary_key', 'id', CAST(id AS VARCHAR)
FROM lookup_log WHERE id IS NULL OR id IN (SELECT id FROM lookup_log GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'vehicles', 'unique_plate', 'plate', CAST(id AS VARCHAR)
FROM vehicles WHERE plate IN (SELECT plate FROM vehicles GROUP BY plate HAVING count(*) > 1)
UNION ALL
SELECT 'vehicles', 'not_null', 'plate', CAST(id AS VARCHAR) FROM vehicles WHERE plate IS NULL
UNION ALL
SELECT 'lookup_log', 'not_null', 'placa', CAST(id AS VARCHAR) FROM lookup_log WHERE placa IS NULL
UNION ALL
SELECT 'lookup_log', 'foreign_key', 'vehiculo_id', CAST(id AS VARCHAR)
FROM lookup_log WHERE vehiculo_id IS NOT NULL AND vehiculo_id NOT IN (SELECT id FROM vehicles WHERE id IS NOT NULL)
UNION ALL
SELECT 'vehicles', 'length', 'auto_nombre', CAST(id AS VARCHAR) FROM vehicles WHERE length(auto_nombre) > 100
UNION ALL
SELECT 'vehicles', 'length', 'plate', CAST(id AS VARCHAR) FROM vehicles WHERE length(plate) > 20
UNION ALL
SELECT 'lookup_log', 'length', 'placa', CAST(id AS VARCHAR) FROM lookup_log WHERE length(placa) > 20
UNION ALL
SELECT 'lookup_log', 'length', 'chk_defaulter', CAST(id AS VARCHAR) FROM lookup_log WHERE length(chk_defaulter) > 10
UNION ALL
SELECT 'lookup_log', 'length', 'type_account', CAST(id AS VARCHAR) FROM lookup_log WHERE length(type_account) > 10
UNION ALL
SELECT 'lookup_log', 'length', 'hora_ejecucion', CAST(id AS VARCHAR) FROM lookup_log WHERE length(hora_ejecucion) > 5
UNION ALL
SELECT 'lookup_log', 'numeric', 'saldo', CAST(id AS VARCHAR) FROM lookup_log WHERE abs(saldo) >= 100000000
UNION ALL
SELECT 'lookup_log', 'numeric', 'adeudado', CAST(id AS VARCHAR) FROM lookup_log WHERE abs(adeudado) >= 100000000
