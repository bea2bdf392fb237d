-- The registered fleet on every date, by each vehicle's newest lookup up to then.
WITH r AS (SELECT *, CAST(fecha_consulta AS DATE) AS dia FROM lookup_log
           WHERE exitosa AND fecha_consulta IS NOT NULL AND vehiculo_id IN (SELECT id FROM vehicles)),
dates AS (SELECT CAST(unnest(generate_series(min(dia), max(dia), INTERVAL 1 DAY)) AS DATE) AS fecha FROM r),
latest AS (SELECT d.fecha, r.* FROM dates d JOIN r ON r.dia <= d.fecha
           QUALIFY row_number() OVER (PARTITION BY d.fecha, vehiculo_id ORDER BY fecha_consulta DESC, id DESC) = 1)
SELECT fecha, count(*) AS vehiculos, count(*) FILTER (WHERE dia = fecha) AS consultados,
       count(*) FILTER (WHERE chk_defaulter = '1') AS morosos,
       CAST(sum(coalesce(saldo, 0)) AS DECIMAL(20, 2)) AS saldo_total,
       CAST(sum(coalesce(adeudado, 0)) AS DECIMAL(20, 2)) AS adeudado_total
FROM latest GROUP BY fecha
