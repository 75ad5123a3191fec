present AS (
    SELECT carrier_id, city_code, period, sum(lives) AS lives, year(period) * 12 + month(period) AS step
    FROM stage_enrollment GROUP BY ALL
),
runs AS (
    SELECT carrier_id, city_code, min(period) AS first_month, max(period) AS last_month, count(*) AS months,
           arg_min(lives, period) AS lives_first, arg_max(lives, period) AS lives_last, min(step) AS since, max(step) AS until
    FROM (SELECT *, step - row_number() OVER (PARTITION BY carrier_id, city_code ORDER BY step) AS run FROM present)
    GROUP BY carrier_id, city_code, run
)
SELECT carrier_id, city_code, first_month, last_month, CAST(months AS INTEGER) AS months,
       CAST(lives_first AS BIGINT) AS lives_first, CAST(lives_last AS BIGINT) AS lives_last,
       CAST(since - 1 - lag(until) OVER (PARTITION BY carrier_id, city_code ORDER BY since) AS INTEGER) AS months_away,
       last_month = (SELECT max(period) FROM stage_enrollment) AS still_present
FROM runs
