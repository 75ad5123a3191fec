SELECT f.* FROM fact_ledger f
WHERE f.location_sk IN (SELECT location_sk FROM dim_location WHERE region = 'Nordeste')
  AND f.account_sk IN (SELECT account_sk FROM dim_account WHERE account_type = 'Despesa')
