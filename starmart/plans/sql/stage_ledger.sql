SELECT * FROM stage_ledger
