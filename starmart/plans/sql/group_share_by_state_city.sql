SELECT state, city,
       CAST(sum(lives) FILTER (WHERE carrier_group = 'Grupo') AS DOUBLE) / CAST(sum(lives) AS DOUBLE) AS group_share
FROM enrollment_rows GROUP BY ALL
