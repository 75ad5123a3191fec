SELECT modality,
       CAST(sum(lives) FILTER (WHERE carrier_id = '312827') AS DOUBLE)
           / CAST((SELECT sum(lives) FROM fact_enrollment) AS DOUBLE) AS market_share
FROM enrollment_rows GROUP BY ALL
