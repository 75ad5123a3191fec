cells AS (
    SELECT day AS month,
           sum(lives) FILTER (WHERE carrier_id = '312827') AS focal,
           sum(lives) FILTER (WHERE carrier_group = 'Grupo') AS grp
    FROM enrollment_rows GROUP BY ALL
)
SELECT month,
       CASE WHEN focal IS NULL OR grp IS NULL OR grp = 0 THEN NULL
            ELSE CAST(focal AS DOUBLE) / CAST(grp AS DOUBLE) END AS share
FROM cells
