SELECT * FROM ledger_leaves
