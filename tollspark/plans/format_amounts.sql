-- Stored amounts as two-decimal text, with and without the balboa sign.
SELECT id, CAST(saldo AS VARCHAR) AS saldo_texto, 'B/.' || CAST(saldo AS VARCHAR) AS saldo_bal,
       CAST(adeudado AS VARCHAR) AS adeudado_texto
FROM lookup_log
