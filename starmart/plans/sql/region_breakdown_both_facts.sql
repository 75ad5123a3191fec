lives AS (SELECT region, CAST(sum(lives) AS BIGINT) AS lives FROM enrollment_rows GROUP BY region),
money AS (
    SELECT region,
           sum(change) FILTER (WHERE account_group = 'Receita de Contraprestação') AS premium_revenue,
           sum(change) FILTER (WHERE account_group = 'Despesa Assistencial') AS claims_expense
    FROM ledger_rows GROUP BY region
)
SELECT coalesce(l.region, m.region) AS region, l.lives, m.premium_revenue, m.claims_expense
FROM lives l FULL OUTER JOIN money m ON l.region = m.region
