loads AS (
    SELECT period, date_diff('month', period, DATE '2026-07-01') AS age,
           GREATEST(COALESCE(date_diff('month', period, loaded), 0), 0) AS delay, lives
    FROM (SELECT CAST(strptime(id_cmpt_movel, '%Y-%m') AS DATE) AS period, CAST(dt_carga AS DATE) AS loaded,
                 CAST(qt_beneficiario_ativo AS INTEGER) AS lives FROM enrollment_counts)
    WHERE lives > 0 AND period <= DATE '2026-07-01'
),
growth AS (
    SELECT k, SUM(CASE WHEN delay <= k + 1 THEN lives ELSE 0 END) / SUM(CASE WHEN delay <= k THEN lives END) AS rate
    FROM loads JOIN range(0, 600) AS d(k) ON age > k
    GROUP BY k
),
months AS (
    SELECT period, age, CAST(SUM(CASE WHEN delay <= age THEN lives ELSE 0 END) AS BIGINT) AS known_lives,
           CAST(SUM(lives) AS BIGINT) AS final_lives
    FROM loads GROUP BY period, age
)
SELECT period, CAST(age AS INTEGER) AS age, known_lives,
       known_lives * COALESCE(product(COALESCE(rate, 1)), 1) AS expected_lives, final_lives
FROM months LEFT JOIN growth ON k >= age
GROUP BY period, age, known_lives, final_lives
