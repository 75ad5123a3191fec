SELECT c.date_sk, k.carrier_sk, p.product_sk, l.location_sk, CAST(sum(e.lives) AS BIGINT) AS lives
FROM stage_enrollment e
JOIN dim_calendar c ON c.day = e.period
JOIN dim_carrier k ON k.carrier_id = e.carrier_id
JOIN product_rows p ON p.plan_code = e.plan_code AND p.carrier_id = e.carrier_id
JOIN dim_location l ON l.state = e.state AND l.city = e.city
GROUP BY ALL
