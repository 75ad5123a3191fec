reasons AS (
    SELECT e.lives,
           CASE WHEN NOT EXISTS (SELECT 1 FROM dim_calendar c WHERE c.day = e.period) THEN 'period_outside_calendar'
                WHEN NOT EXISTS (SELECT 1 FROM dim_carrier k WHERE k.carrier_id = e.carrier_id) THEN 'unknown_carrier'
                WHEN NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.plan_code = e.plan_code) THEN 'unknown_plan'
                WHEN NOT EXISTS (SELECT 1 FROM dim_location l WHERE l.state = e.state AND l.city = e.city) THEN 'unknown_location'
                ELSE 'kept' END AS reason
    FROM stage_enrollment e
)
SELECT reason, CAST(count(*) AS BIGINT) AS rows, CAST(sum(lives) AS BIGINT) AS lives
FROM reasons GROUP BY reason
