SELECT f.* FROM fact_enrollment f
WHERE f.product_sk IN (SELECT product_sk FROM dim_product
                       WHERE plan_status = 'Ativo' AND coverage = 'Médico-hospitalar')
