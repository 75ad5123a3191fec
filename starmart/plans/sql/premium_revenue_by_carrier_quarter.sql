SELECT carrier_id, year, quarter,
       sum(change) FILTER (WHERE account_group = 'Receita de Contraprestação') AS premium_revenue
FROM ledger_rows GROUP BY ALL
