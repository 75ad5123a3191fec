SELECT carrier_id, year, quarter,
       sum(change) FILTER (WHERE account_group = 'Despesa Assistencial') AS claims_expense
FROM ledger_rows GROUP BY ALL
