SELECT account_type, year, sum(change) AS total_change FROM ledger_rows GROUP BY ALL
