SELECT g.account_group,
       (SELECT sum(change) FROM ledger_rows WHERE account_group = 'Receita de Contraprestação') AS premium_revenue
FROM (SELECT DISTINCT account_group FROM ledger_rows) g
