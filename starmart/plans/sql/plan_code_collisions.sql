SELECT plan_code, CAST(count(*) AS BIGINT) AS product_rows,
       CAST(count(DISTINCT carrier_id) AS BIGINT) AS carriers
FROM stage_products
WHERE plan_code IS NOT NULL
GROUP BY plan_code
HAVING count(*) >= 2
