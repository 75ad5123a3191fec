cells AS (
    SELECT carrier_id,
           sum(closing) FILTER (WHERE account_group = 'Despesa Assistencial') AS claims,
           sum(closing) FILTER (WHERE account_group = 'Receita de Contraprestação') AS premiums
    FROM ledger_rows GROUP BY ALL
),
flagged AS (
    SELECT carrier_id,
           CASE WHEN premiums IS NULL OR premiums = 0 OR claims IS NULL THEN NULL
                ELSE CAST(claims AS DOUBLE) / CAST(premiums AS DOUBLE) END AS loss_ratio,
           coalesce(CASE WHEN premiums IS NULL OR premiums = 0 OR claims IS NULL THEN NULL
                         WHEN premiums > 0 THEN claims >= premiums * 0.9
                         ELSE claims <= premiums * 0.9 END, false) AS critical
    FROM cells
)
SELECT carrier_id, loss_ratio,
       CASE WHEN critical THEN '#C0392B' ELSE '#27AE60' END AS color,
       CASE WHEN critical THEN '⚠ Sinistralidade Crítica' ELSE '✓ Sinistralidade Normal' END AS status
FROM flagged
