monthly AS (
    SELECT state, day AS month,
           CAST(coalesce(sum(lives) FILTER (WHERE carrier_id = '312827'), 0) AS BIGINT) AS focal_lives,
           CAST(sum(lives) AS BIGINT) AS lives
    FROM enrollment_rows GROUP BY ALL
),
shares AS (
    SELECT *, CASE WHEN lives IS NULL OR lives = 0 THEN NULL
                   ELSE CAST(focal_lives AS DOUBLE) / CAST(lives AS DOUBLE) END AS share
    FROM monthly
)
SELECT state, month, focal_lives, lives, share,
       lag(share) OVER (PARTITION BY state ORDER BY month) AS previous_share,
       share - lag(share) OVER (PARTITION BY state ORDER BY month) AS change
FROM shares
