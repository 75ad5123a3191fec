members AS (
    SELECT carrier_id, year, quarter, sum(lives) AS member_months FROM enrollment_rows GROUP BY ALL
),
costs AS (
    SELECT carrier_id, year, quarter, sum(change) FILTER (account_group = 'Receita de Contraprestação') AS revenue,
           sum(change) FILTER (account_group = 'Despesa Assistencial') AS expense,
           sum(closing) FILTER (account_group = 'Receita de Contraprestação') AS premiums,
           sum(closing) FILTER (account_group = 'Despesa Assistencial') AS claims
    FROM ledger_rows GROUP BY ALL
),
quarters AS (
    SELECT *, year * 4 + quarter AS step FROM members FULL JOIN costs USING (carrier_id, year, quarter)
)
SELECT q.carrier_id, q.year, q.quarter, count(*) AS quarters,
       CAST(sum(o.member_months) FILTER (o.year = q.year) AS BIGINT) AS member_months_ytd,
       sum(o.revenue) FILTER (o.year = q.year) AS premium_revenue_ytd, sum(o.expense) FILTER (o.year = q.year) AS claims_expense_ytd,
       CAST(sum(o.member_months) AS BIGINT) AS member_months_12m, sum(o.revenue) AS premium_revenue_12m,
       sum(o.expense) AS claims_expense_12m,
       CAST(sum(o.claims) AS DOUBLE) / nullif(CAST(sum(o.premiums) AS DOUBLE), 0) AS loss_ratio_12m
FROM quarters q JOIN quarters o ON o.carrier_id = q.carrier_id AND o.step BETWEEN q.step - 3 AND q.step
GROUP BY q.carrier_id, q.year, q.quarter
