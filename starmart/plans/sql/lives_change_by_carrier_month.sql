monthly AS (
    SELECT carrier_id, day AS month, CAST(sum(lives) AS BIGINT) AS lives
    FROM enrollment_rows GROUP BY ALL
)
SELECT carrier_id, month, lives,
       lag(lives) OVER (PARTITION BY carrier_id ORDER BY month) AS previous_lives,
       lives - lag(lives) OVER (PARTITION BY carrier_id ORDER BY month) AS change
FROM monthly
