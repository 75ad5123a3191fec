reasons AS (
    SELECT f.closing,
           CASE WHEN NOT EXISTS (SELECT 1 FROM dim_calendar c WHERE c.day = f.period) THEN 'period_outside_calendar'
                WHEN NOT EXISTS (SELECT 1 FROM dim_carrier k WHERE k.carrier_id = f.carrier_id) THEN 'unknown_carrier'
                WHEN NOT EXISTS (SELECT 1 FROM dim_account a WHERE a.account_code = f.account_code) THEN 'account_not_income'
                WHEN NOT EXISTS (SELECT 1 FROM dim_carrier k JOIN dim_location l
                                   ON l.state = k.hq_state AND l.city = k.hq_city_title
                                 WHERE k.carrier_id = f.carrier_id) THEN 'no_location'
                ELSE 'kept' END AS reason
    FROM ledger_leaves f
)
SELECT reason, CAST(count(*) AS BIGINT) AS rows, CAST(sum(closing) AS DECIMAL(28, 2)) AS closing
FROM reasons GROUP BY reason
