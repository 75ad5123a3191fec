totals AS (
    SELECT sum(change) AS total_change,
           sum(change) FILTER (WHERE account_group = 'Receita de Contraprestação') AS premium_revenue,
           sum(change) FILTER (WHERE account_group = 'Despesa Assistencial') AS claims_expense,
           sum(change) FILTER (WHERE account_type = 'Despesa' AND account_group = 'Outras Contas') AS other_expenses,
           sum(closing) FILTER (WHERE account_group = 'Despesa Assistencial') AS claims,
           sum(closing) FILTER (WHERE account_group = 'Receita de Contraprestação') AS premiums
    FROM ledger_rows
)
SELECT total_change, premium_revenue, claims_expense,
       CASE WHEN premium_revenue IS NULL AND claims_expense IS NULL THEN NULL
            ELSE coalesce(premium_revenue, 0) - coalesce(claims_expense, 0) END AS operating_profit,
       other_expenses,
       CASE WHEN premiums IS NULL OR premiums = 0 OR claims IS NULL THEN NULL
            ELSE CAST(claims AS DOUBLE) / CAST(premiums AS DOUBLE) END AS loss_ratio,
       CASE WHEN coalesce(CASE WHEN premiums IS NULL OR premiums = 0 OR claims IS NULL THEN NULL
                               WHEN premiums > 0 THEN claims >= premiums * 0.9
                               ELSE claims <= premiums * 0.9 END, false)
            THEN '⚠ Sinistralidade Crítica' ELSE '✓ Sinistralidade Normal' END AS status
FROM totals
