-- Top-ups and spending of every registered vehicle by month, from its successive balances.
WITH r AS (SELECT l.id, l.vehiculo_id, v.plate, l.saldo, l.fecha_consulta,
                  coalesce(lag(l.saldo) OVER (PARTITION BY l.vehiculo_id ORDER BY l.fecha_consulta, l.id), l.saldo) AS antes
           FROM lookup_log l JOIN vehicles v ON l.vehiculo_id = v.id
           WHERE l.exitosa AND l.saldo IS NOT NULL AND l.fecha_consulta IS NOT NULL)
SELECT vehiculo_id, plate, CAST(date_trunc('month', fecha_consulta) AS DATE) AS mes,
       first(antes ORDER BY fecha_consulta, id) AS saldo_inicial,
       CAST(sum(greatest(saldo - antes, 0)) AS DECIMAL(20, 2)) AS recargas,
       CAST(sum(greatest(antes - saldo, 0)) AS DECIMAL(20, 2)) AS consumo,
       last(saldo ORDER BY fecha_consulta, id) AS saldo_final
FROM r GROUP BY ALL
