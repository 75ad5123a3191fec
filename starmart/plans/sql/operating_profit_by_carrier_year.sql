cells AS (
    SELECT carrier_id, year,
           sum(change) FILTER (WHERE account_group = 'Receita de Contraprestação') AS revenue,
           sum(change) FILTER (WHERE account_group = 'Despesa Assistencial') AS claims
    FROM ledger_rows GROUP BY ALL
)
SELECT carrier_id, year,
       CASE WHEN revenue IS NULL AND claims IS NULL THEN NULL
            ELSE coalesce(revenue, 0) - coalesce(claims, 0) END AS operating_profit
FROM cells
