cells AS (
    SELECT day AS month,
           sum(lives) FILTER (WHERE carrier_id = '312827') AS focal,
           sum(lives) FILTER (WHERE state = 'CE') AS in_state
    FROM enrollment_rows GROUP BY ALL
)
SELECT month,
       CASE WHEN focal IS NULL OR in_state IS NULL OR in_state = 0 THEN NULL
            ELSE CAST(focal AS DOUBLE) / CAST(in_state AS DOUBLE) END AS share
FROM cells
