latest AS (
    SELECT file_name, record_number, any_value(record) AS record
    FROM json_deliveries
    WHERE (file_name, delivered_at) IN (SELECT (file_name, max(delivered_at)) FROM json_deliveries GROUP BY file_name)
    GROUP BY ALL
),
good AS (
    SELECT json_extract_string(record, '$.id_cmpt_movel') AS month, json_extract_string(record, '$.operadora.registro') AS carrier_id,
           CAST(json_extract_string(record, '$.beneficiarios.ativos') AS BIGINT) AS lives
    FROM latest
    WHERE CASE WHEN json_valid(record) THEN json_type(record) = 'OBJECT' AND json_type(record, '$.id_cmpt_movel') = 'VARCHAR'
               AND json_type(record, '$.operadora.registro') = 'VARCHAR'
               AND json_type(record, '$.beneficiarios.ativos') IN ('BIGINT', 'UBIGINT') END
)
SELECT CAST(month || '-01' AS DATE) AS period, carrier_id, CAST(sum(lives) AS BIGINT) AS lives, count(*) AS records
FROM good
WHERE lives > 0 AND regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])')
GROUP BY ALL
