-- Vehicles not looked up within a day of the latest lookup, longest ago first.
WITH u AS (SELECT vehiculo_id, max(fecha_consulta) AS ultima FROM lookup_log WHERE exitosa GROUP BY 1)
SELECT v.id AS vehiculo_id, v.plate, u.ultima AS ultima_consulta,
       row_number() OVER (ORDER BY u.ultima NULLS FIRST, v.id) AS orden
FROM vehicles v LEFT JOIN u ON u.vehiculo_id = v.id
WHERE u.ultima IS NULL OR u.ultima + INTERVAL 24 HOUR <= (SELECT max(fecha_consulta) FROM lookup_log)
