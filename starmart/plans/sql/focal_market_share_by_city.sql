SELECT state, city,
       CAST(sum(lives) FILTER (WHERE carrier_id = '312827') AS BIGINT) AS focal_lives,
       CAST(sum(lives) FILTER (WHERE carrier_id = '312827') AS DOUBLE) / CAST(sum(lives) AS DOUBLE) AS market_share
FROM enrollment_rows GROUP BY ALL
