cells AS (
    SELECT carrier_id,
           sum(change) FILTER (WHERE account_group = 'Receita de Contraprestação') AS premium_revenue,
           sum(change) FILTER (WHERE account_group = 'Despesa Assistencial') AS claims_expense,
           sum(change) FILTER (WHERE account_group = 'Outras Contas') AS other_accounts,
           sum(closing) FILTER (WHERE account_group = 'Despesa Assistencial') AS claims,
           sum(closing) FILTER (WHERE account_group = 'Receita de Contraprestação') AS premiums
    FROM ledger_rows GROUP BY carrier_id
)
SELECT carrier_id, premium_revenue, claims_expense, other_accounts,
       CASE WHEN premiums IS NULL OR premiums = 0 OR claims IS NULL THEN NULL
            ELSE CAST(claims AS DOUBLE) / CAST(premiums AS DOUBLE) END AS loss_ratio
FROM cells
