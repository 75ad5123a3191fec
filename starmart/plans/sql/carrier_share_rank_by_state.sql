cells AS (
    SELECT state, carrier_id, CAST(sum(lives) AS BIGINT) AS lives
    FROM enrollment_rows GROUP BY ALL
)
SELECT state, carrier_id, lives,
       CASE WHEN sum(lives) OVER (PARTITION BY state) = 0 THEN NULL
            ELSE CAST(lives AS DOUBLE) / CAST(sum(lives) OVER (PARTITION BY state) AS DOUBLE) END AS share,
       CAST(dense_rank() OVER (PARTITION BY state ORDER BY lives DESC) AS BIGINT) AS rank
FROM cells
