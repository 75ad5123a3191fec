SELECT 4 AS depth, level_1, level_2, level_3, level_4, sum(change) AS total_change
FROM ledger_rows GROUP BY level_1, level_2, level_3, level_4
UNION ALL
SELECT 3, level_1, level_2, level_3, NULL, sum(change) FROM ledger_rows GROUP BY level_1, level_2, level_3
UNION ALL
SELECT 2, level_1, level_2, NULL, NULL, sum(change) FROM ledger_rows GROUP BY level_1, level_2
UNION ALL
SELECT 1, level_1, NULL, NULL, NULL, sum(change) FROM ledger_rows GROUP BY level_1
UNION ALL
SELECT 0, NULL, NULL, NULL, NULL, sum(change) FROM ledger_rows
