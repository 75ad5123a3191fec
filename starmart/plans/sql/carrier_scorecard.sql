lives AS (SELECT carrier_id, sum(lives) AS lives FROM enrollment_rows GROUP BY carrier_id),
money AS (
    SELECT carrier_id,
           sum(change) FILTER (WHERE account_group = 'Receita de Contraprestação') AS premium_revenue,
           sum(change) FILTER (WHERE account_group = 'Despesa Assistencial') AS claims_expense,
           sum(closing) FILTER (WHERE account_group = 'Despesa Assistencial') AS claims,
           sum(closing) FILTER (WHERE account_group = 'Receita de Contraprestação') AS premiums
    FROM ledger_rows GROUP BY carrier_id
)
SELECT coalesce(l.carrier_id, m.carrier_id) AS carrier_id, CAST(l.lives AS BIGINT) AS lives,
       CAST(l.lives AS DOUBLE) / (SELECT sum(lives) FROM fact_enrollment) AS market_share,
       m.premium_revenue, m.claims_expense,
       CASE WHEN m.premiums IS NULL OR m.premiums = 0 OR m.claims IS NULL THEN NULL
            ELSE CAST(m.claims AS DOUBLE) / CAST(m.premiums AS DOUBLE) END AS loss_ratio,
       CASE WHEN coalesce(CASE WHEN m.premiums IS NULL OR m.premiums = 0 OR m.claims IS NULL THEN NULL
                               WHEN m.premiums > 0 THEN m.claims >= m.premiums * 0.9
                               ELSE m.claims <= m.premiums * 0.9 END, false)
            THEN '⚠ Sinistralidade Crítica' ELSE '✓ Sinistralidade Normal' END AS status
FROM lives l FULL OUTER JOIN money m ON l.carrier_id = m.carrier_id
