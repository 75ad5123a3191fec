SELECT carrier_id, year,
       sum(change) FILTER (WHERE account_type = 'Despesa' AND account_group = 'Outras Contas') AS other_expenses
FROM ledger_rows GROUP BY ALL
