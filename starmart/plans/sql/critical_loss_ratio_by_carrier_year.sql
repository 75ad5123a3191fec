cells AS (
    SELECT carrier_id, year,
           sum(closing) FILTER (WHERE account_group = 'Despesa Assistencial') AS claims,
           sum(closing) FILTER (WHERE account_group = 'Receita de Contraprestação') AS premiums
    FROM ledger_rows GROUP BY ALL
)
SELECT carrier_id, year, CAST(claims AS DOUBLE) / CAST(premiums AS DOUBLE) AS loss_ratio,
       '⚠ Sinistralidade Crítica' AS status
FROM cells
WHERE premiums IS NOT NULL AND premiums <> 0 AND claims IS NOT NULL
  AND CASE WHEN premiums > 0 THEN claims >= premiums * 0.9 ELSE claims <= premiums * 0.9 END
