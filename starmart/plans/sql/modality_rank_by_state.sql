pairs AS (
    SELECT s.state, m.modality
    FROM (SELECT DISTINCT state FROM enrollment_rows) s,
         (SELECT DISTINCT modality FROM dim_carrier) m
),
cell_lives AS (
    SELECT state, modality, CAST(sum(lives) AS BIGINT) AS lives FROM enrollment_rows GROUP BY ALL
)
SELECT p.state, p.modality, c.lives,
       CAST(dense_rank() OVER (PARTITION BY p.state ORDER BY c.lives DESC NULLS LAST) AS BIGINT) AS rank
FROM pairs p
LEFT JOIN cell_lives c ON c.state IS NOT DISTINCT FROM p.state AND c.modality IS NOT DISTINCT FROM p.modality
