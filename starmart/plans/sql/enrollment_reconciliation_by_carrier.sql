staged AS (
    SELECT e.carrier_id, e.lives,
           EXISTS (SELECT 1 FROM dim_calendar c WHERE c.day = e.period)
           AND EXISTS (SELECT 1 FROM dim_carrier k WHERE k.carrier_id = e.carrier_id)
           AND EXISTS (SELECT 1 FROM dim_product p WHERE p.plan_code = e.plan_code)
           AND EXISTS (SELECT 1 FROM dim_location l WHERE l.state = e.state AND l.city = e.city) AS kept
    FROM stage_enrollment e
),
source AS (
    SELECT carrier_id, sum(lives) AS lives, coalesce(sum(lives) FILTER (NOT kept), 0) AS dropped FROM staged GROUP BY ALL
),
fact AS (
    SELECT carrier_id, sum(lives) AS lives FROM enrollment_rows GROUP BY ALL
)
SELECT s.carrier_id, CAST(s.lives AS BIGINT) AS source_lives, CAST(s.dropped AS BIGINT) AS dropped_lives,
       CAST(coalesce(f.lives, 0) - s.lives + s.dropped AS BIGINT) AS repeated_lives,
       CAST(coalesce(f.lives, 0) AS BIGINT) AS fact_lives
FROM source s LEFT JOIN fact f USING (carrier_id)
