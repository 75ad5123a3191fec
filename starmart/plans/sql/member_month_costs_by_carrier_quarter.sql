members AS (
    SELECT carrier_id, year, quarter, count(DISTINCT day) AS months, sum(lives) AS member_months
    FROM enrollment_rows GROUP BY ALL
),
costs AS (
    SELECT carrier_id, year, quarter,
           sum(change) FILTER (account_group = 'Receita de Contraprestação') AS premium_revenue,
           sum(change) FILTER (account_group = 'Despesa Assistencial') AS claims_expense
    FROM ledger_rows GROUP BY ALL
)
SELECT carrier_id, year, quarter, coalesce(months, 0) AS months, CAST(member_months AS BIGINT) AS member_months,
       premium_revenue, claims_expense, CAST(premium_revenue AS DOUBLE) / member_months AS premium_per_member_month,
       CAST(claims_expense AS DOUBLE) / member_months AS claims_per_member_month
FROM members FULL JOIN costs USING (carrier_id, year, quarter)
