SELECT * FROM stage_products
