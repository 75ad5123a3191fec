by_name AS (
    SELECT city,
           CAST(sum(lives) FILTER (WHERE carrier_group = 'Grupo') AS DOUBLE) / CAST(sum(lives) AS DOUBLE) AS sort_key
    FROM enrollment_rows GROUP BY city
),
keyed AS (
    SELECT c.state, c.city, n.sort_key
    FROM (SELECT DISTINCT state, city FROM enrollment_rows) c
    JOIN by_name n ON n.city IS NOT DISTINCT FROM c.city
)
SELECT state, city, sort_key,
       row_number() OVER (ORDER BY sort_key DESC NULLS LAST, city ASC NULLS LAST, state ASC) AS position
FROM keyed
