SELECT 'fact_ledger' AS table_name, 'date_sk' AS column_name,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE coalesce(m.n, 0) = 0) AS BIGINT) AS unmatched,
       CAST(count(*) FILTER (WHERE m.n > 1) AS BIGINT) AS repeated
FROM fact_ledger f LEFT JOIN (SELECT date_sk, count(*) AS n FROM dim_calendar GROUP BY date_sk) m ON m.date_sk = f.date_sk
UNION ALL
SELECT 'fact_ledger' AS table_name, 'carrier_sk' AS column_name,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE coalesce(m.n, 0) = 0) AS BIGINT) AS unmatched,
       CAST(count(*) FILTER (WHERE m.n > 1) AS BIGINT) AS repeated
FROM fact_ledger f LEFT JOIN (SELECT carrier_sk, count(*) AS n FROM dim_carrier GROUP BY carrier_sk) m ON m.carrier_sk = f.carrier_sk
UNION ALL
SELECT 'fact_ledger' AS table_name, 'account_sk' AS column_name,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE coalesce(m.n, 0) = 0) AS BIGINT) AS unmatched,
       CAST(count(*) FILTER (WHERE m.n > 1) AS BIGINT) AS repeated
FROM fact_ledger f LEFT JOIN (SELECT account_sk, count(*) AS n FROM dim_account GROUP BY account_sk) m ON m.account_sk = f.account_sk
UNION ALL
SELECT 'fact_ledger' AS table_name, 'location_sk' AS column_name,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE coalesce(m.n, 0) = 0) AS BIGINT) AS unmatched,
       CAST(count(*) FILTER (WHERE m.n > 1) AS BIGINT) AS repeated
FROM fact_ledger f LEFT JOIN (SELECT location_sk, count(*) AS n FROM dim_location GROUP BY location_sk) m ON m.location_sk = f.location_sk
UNION ALL
SELECT 'fact_enrollment' AS table_name, 'date_sk' AS column_name,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE coalesce(m.n, 0) = 0) AS BIGINT) AS unmatched,
       CAST(count(*) FILTER (WHERE m.n > 1) AS BIGINT) AS repeated
FROM fact_enrollment f LEFT JOIN (SELECT date_sk, count(*) AS n FROM dim_calendar GROUP BY date_sk) m ON m.date_sk = f.date_sk
UNION ALL
SELECT 'fact_enrollment' AS table_name, 'carrier_sk' AS column_name,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE coalesce(m.n, 0) = 0) AS BIGINT) AS unmatched,
       CAST(count(*) FILTER (WHERE m.n > 1) AS BIGINT) AS repeated
FROM fact_enrollment f LEFT JOIN (SELECT carrier_sk, count(*) AS n FROM dim_carrier GROUP BY carrier_sk) m ON m.carrier_sk = f.carrier_sk
UNION ALL
SELECT 'fact_enrollment' AS table_name, 'product_sk' AS column_name,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE coalesce(m.n, 0) = 0) AS BIGINT) AS unmatched,
       CAST(count(*) FILTER (WHERE m.n > 1) AS BIGINT) AS repeated
FROM fact_enrollment f LEFT JOIN (SELECT product_sk, count(*) AS n FROM dim_product GROUP BY product_sk) m ON m.product_sk = f.product_sk
UNION ALL
SELECT 'fact_enrollment' AS table_name, 'location_sk' AS column_name,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE coalesce(m.n, 0) = 0) AS BIGINT) AS unmatched,
       CAST(count(*) FILTER (WHERE m.n > 1) AS BIGINT) AS repeated
FROM fact_enrollment f LEFT JOIN (SELECT location_sk, count(*) AS n FROM dim_location GROUP BY location_sk) m ON m.location_sk = f.location_sk
UNION ALL
SELECT 'dim_calendar', 'date_sk', (SELECT count(*) FROM dim_calendar),
       (SELECT count(*) FROM range(1, (SELECT count(*) FROM dim_calendar) + 1) r(i)
        WHERE NOT EXISTS (SELECT 1 FROM dim_calendar x WHERE x.date_sk = r.i)),
       (SELECT count(*) FROM (SELECT date_sk FROM dim_calendar GROUP BY date_sk HAVING count(*) >= 2))
UNION ALL
SELECT 'dim_carrier', 'carrier_sk', (SELECT count(*) FROM dim_carrier),
       (SELECT count(*) FROM range(1, (SELECT count(*) FROM dim_carrier) + 1) r(i)
        WHERE NOT EXISTS (SELECT 1 FROM dim_carrier x WHERE x.carrier_sk = r.i)),
       (SELECT count(*) FROM (SELECT carrier_sk FROM dim_carrier GROUP BY carrier_sk HAVING count(*) >= 2))
UNION ALL
SELECT 'dim_account', 'account_sk', (SELECT count(*) FROM dim_account),
       (SELECT count(*) FROM range(1, (SELECT count(*) FROM dim_account) + 1) r(i)
        WHERE NOT EXISTS (SELECT 1 FROM dim_account x WHERE x.account_sk = r.i)),
       (SELECT count(*) FROM (SELECT account_sk FROM dim_account GROUP BY account_sk HAVING count(*) >= 2))
UNION ALL
SELECT 'dim_location', 'location_sk', (SELECT count(*) FROM dim_location),
       (SELECT count(*) FROM range(1, (SELECT count(*) FROM dim_location) + 1) r(i)
        WHERE NOT EXISTS (SELECT 1 FROM dim_location x WHERE x.location_sk = r.i)),
       (SELECT count(*) FROM (SELECT location_sk FROM dim_location GROUP BY location_sk HAVING count(*) >= 2))
UNION ALL
SELECT 'dim_product', 'product_sk', (SELECT count(*) FROM dim_product),
       (SELECT count(*) FROM range(1, (SELECT count(*) FROM dim_product) + 1) r(i)
        WHERE NOT EXISTS (SELECT 1 FROM dim_product x WHERE x.product_sk = r.i)),
       (SELECT count(*) FROM (SELECT product_sk FROM dim_product GROUP BY product_sk HAVING count(*) >= 2))
