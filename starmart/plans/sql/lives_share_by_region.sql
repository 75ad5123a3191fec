SELECT region, CAST(sum(lives) AS BIGINT) AS lives,
       CAST(sum(lives) AS DOUBLE) / (SELECT sum(lives) FROM fact_enrollment) AS share
FROM enrollment_rows GROUP BY region
