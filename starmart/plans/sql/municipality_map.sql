spellings AS (
    SELECT city_code, city, count(*) AS n FROM stage_enrollment WHERE city IS NOT NULL GROUP BY ALL
),
states AS (
    SELECT city_code, state, count(*) AS n FROM stage_enrollment WHERE state IS NOT NULL GROUP BY ALL
),
months AS (
    SELECT period, city_code, CAST(sum(lives) AS BIGINT) AS lives FROM stage_enrollment GROUP BY ALL
)
SELECT period, city_code,
       (SELECT city FROM spellings s WHERE s.city_code IS NOT DISTINCT FROM m.city_code ORDER BY n DESC, city LIMIT 1) AS city,
       (SELECT state FROM states s WHERE s.city_code IS NOT DISTINCT FROM m.city_code ORDER BY n DESC, state LIMIT 1) AS state,
       lives, lives / sum(lives) OVER (PARTITION BY period) AS share
FROM months m
