earlier AS (
    SELECT day AS month, sum(lives) AS lives
    FROM (SELECT CAST(strptime(id_cmpt_movel, '%Y-%m') AS DATE) AS period, cd_operadora AS carrier_id, cd_plano AS plan_code,
                 nm_municipio AS city, sg_uf AS state, CAST(qt_beneficiario_ativo AS INTEGER) AS lives
          FROM enrollment_counts
          WHERE CAST(qt_beneficiario_ativo AS INTEGER) > 0 AND coalesce(dt_carga < '2026-06-01', true)) e
    JOIN dim_calendar c ON c.day = e.period
    JOIN dim_carrier k ON k.carrier_id = e.carrier_id
    JOIN dim_product p ON p.plan_code = e.plan_code
    WHERE e.state IS NOT NULL AND e.city IS NOT NULL
    GROUP BY day
),
later AS (
    SELECT day AS month, sum(lives) AS lives FROM enrollment_rows GROUP BY day
)
SELECT month, CAST(earlier.lives AS BIGINT) AS lives_before, CAST(later.lives AS BIGINT) AS lives_after,
       CAST(coalesce(later.lives, 0) - coalesce(earlier.lives, 0) AS BIGINT) AS change,
       month IN (SELECT strptime(id_cmpt_movel, '%Y-%m') FROM enrollment_counts
                 WHERE dt_carga >= '2026-06-01' AND CAST(qt_beneficiario_ativo AS INTEGER) > 0) AS rebuilt
FROM earlier FULL JOIN later USING (month)
