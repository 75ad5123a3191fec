keyed AS (
    SELECT * FROM stage_ledger
    WHERE carrier_id IS NOT NULL AND period IS NOT NULL AND account_code IS NOT NULL
),
leaf_sums AS (
    SELECT carrier_id, period, sum(closing) AS leaf_closing FROM ledger_leaves
    WHERE carrier_id IS NOT NULL AND period IS NOT NULL AND account_code IS NOT NULL
    GROUP BY ALL
),
top_sums AS (
    SELECT s.carrier_id, s.period, sum(s.closing) AS top_closing FROM keyed s
    WHERE NOT EXISTS (
        SELECT 1 FROM keyed t
        WHERE t.carrier_id = s.carrier_id AND t.period = s.period
          AND length(t.account_code) < length(s.account_code)
          AND starts_with(s.account_code, t.account_code))
    GROUP BY ALL
),
both_sums AS (
    SELECT coalesce(l.carrier_id, t.carrier_id) AS carrier_id, coalesce(l.period, t.period) AS period,
           l.leaf_closing, t.top_closing
    FROM leaf_sums l FULL JOIN top_sums t ON l.carrier_id = t.carrier_id AND l.period = t.period
)
SELECT carrier_id, period, CAST(leaf_closing AS DECIMAL(28, 2)) AS leaf_closing,
       CAST(top_closing AS DECIMAL(28, 2)) AS top_closing,
       CAST(leaf_closing - top_closing AS DECIMAL(29, 2)) AS difference,
       leaf_closing - top_closing = 0 AS balanced
FROM both_sums
