-- Number, balance text and amount of every captured tag page.
SELECT numero AS numero_pedido, captured_at,
       CASE WHEN body_text IS NULL OR err THEN numero
            WHEN regexp_matches(body_text, '\d{10}') THEN regexp_extract(body_text, '(\d{10})', 1)
            ELSE numero END AS numero,
       CASE WHEN body_text IS NULL THEN 'Error' WHEN err THEN 'Número inválido'
            WHEN regexp_matches(body_text, 'B/\.\d+\.\d+') THEN 'B/.' || regexp_extract(body_text, 'B/\.(\d+\.\d+)', 1)
            ELSE 'No encontrado' END AS saldo_completo,
       CASE WHEN body_text IS NULL OR err OR NOT regexp_matches(body_text, 'B/\.\d+\.\d+') THEN CAST(0 AS DECIMAL(12,2))
            ELSE TRY_CAST(regexp_extract(body_text, 'B/\.(\d+\.\d+)', 1) AS DECIMAL(12,2)) END AS cantidad
FROM (SELECT *, contains(body_text, 'no válido') OR contains(body_text, 'Error')
                OR contains(body_text, 'incorrecto') AS err
      FROM tag_pages)
