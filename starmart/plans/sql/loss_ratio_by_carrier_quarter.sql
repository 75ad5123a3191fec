cells AS (
    SELECT carrier_id, year, quarter,
           sum(closing) FILTER (WHERE account_group = 'Despesa Assistencial') AS claims,
           sum(closing) FILTER (WHERE account_group = 'Receita de Contraprestação') AS premiums
    FROM ledger_rows GROUP BY ALL
)
SELECT carrier_id, year, quarter,
       CASE WHEN premiums IS NULL OR premiums = 0 OR claims IS NULL THEN NULL
            ELSE CAST(claims AS DOUBLE) / CAST(premiums AS DOUBLE) END AS loss_ratio
FROM cells
