SELECT region, day AS month,
       CAST(sum(lives) FILTER (WHERE carrier_group = 'Grupo') AS BIGINT) AS group_lives,
       CAST(sum(lives) AS BIGINT) AS lives,
       CAST(sum(lives) FILTER (WHERE carrier_group = 'Grupo') AS DOUBLE) / CAST(sum(lives) AS DOUBLE) AS group_share
FROM enrollment_rows GROUP BY ALL
