quarterly AS (
    SELECT carrier_id, make_date(year, quarter * 3 - 2, 1) AS first_day, year * 4 + quarter AS step,
           sum(closing) FILTER (account_group = 'Despesa Assistencial') AS claims,
           sum(closing) FILTER (account_group = 'Receita de Contraprestação') AS premiums
    FROM ledger_rows GROUP BY ALL
),
critical AS (
    SELECT *, step - row_number() OVER (PARTITION BY carrier_id ORDER BY step) AS run
    FROM quarterly
    WHERE premiums <> 0 AND sign(premiums) * 10 * claims >= sign(premiums) * 9 * premiums
)
SELECT carrier_id, min(first_day) AS first_quarter,
       CASE WHEN count(*) >= 2 THEN CAST(min(first_day) + INTERVAL 3 MONTH AS DATE) END AS alert_quarter,
       CAST(count(*) AS INTEGER) AS quarters, max(CAST(claims AS DOUBLE) / CAST(premiums AS DOUBLE)) AS worst_loss_ratio
FROM critical
GROUP BY carrier_id, run
