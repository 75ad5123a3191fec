SELECT 'dim_calendar' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM dim_calendar
UNION ALL SELECT 'dim_carrier', count(*) FROM dim_carrier
UNION ALL SELECT 'dim_location', count(*) FROM dim_location
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_account', count(*) FROM dim_account
UNION ALL SELECT 'fact_ledger', count(*) FROM fact_ledger
UNION ALL SELECT 'fact_enrollment', count(*) FROM fact_enrollment
