cells AS (
    SELECT sum(lives) FILTER (WHERE carrier_id = '312827') AS focal, sum(lives) AS in_state
    FROM enrollment_rows WHERE state = 'CE'
)
SELECT CASE WHEN focal IS NULL OR in_state IS NULL OR in_state = 0 THEN NULL
            ELSE CAST(focal AS DOUBLE) / CAST(in_state AS DOUBLE) END AS share
FROM cells
