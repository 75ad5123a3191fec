cells AS (
    SELECT carrier_id, year, quarter,
           sum(closing) FILTER (WHERE account_group = 'Despesa Assistencial') AS claims,
           sum(closing) FILTER (WHERE account_group = 'Receita de Contraprestação') AS premiums
    FROM ledger_rows GROUP BY ALL
),
flagged AS (
    SELECT carrier_id, year, quarter,
           CASE WHEN claims IS NULL OR premiums IS NULL OR premiums = 0 THEN NULL
                ELSE CAST(claims AS DOUBLE) / CAST(premiums AS DOUBLE) END AS loss_ratio,
           coalesce(premiums IS NOT NULL AND premiums <> 0 AND claims IS NOT NULL
                    AND CASE WHEN premiums > 0 THEN claims >= premiums * 0.9
                             ELSE claims <= premiums * 0.9 END, false) AS critical
    FROM cells
)
SELECT carrier_id, year, quarter, loss_ratio,
       lag(loss_ratio) OVER w AS previous_loss_ratio, critical,
       critical AND NOT coalesce(lag(critical) OVER w, false) AS turned_critical
FROM flagged
WINDOW w AS (PARTITION BY carrier_id ORDER BY year, quarter)
