SELECT * FROM fact_ledger
