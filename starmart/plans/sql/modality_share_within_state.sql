cells AS (SELECT state, modality, sum(lives) AS lives FROM enrollment_rows GROUP BY ALL)
SELECT state, modality, CAST(lives AS BIGINT) AS lives,
       CAST(lives AS DOUBLE) / nullif(sum(lives) OVER (PARTITION BY state), 0) AS share
FROM cells
