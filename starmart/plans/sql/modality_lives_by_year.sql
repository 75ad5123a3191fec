SELECT modality, year, CAST(sum(lives) AS BIGINT) AS lives FROM enrollment_rows GROUP BY ALL
