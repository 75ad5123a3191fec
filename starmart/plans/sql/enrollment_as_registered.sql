SELECT r.day AS month, r.carrier_id, legal_name, h.modality, hq_city, hq_state, status, valid_from,
       CAST(sum(lives) AS BIGINT) AS lives
FROM enrollment_rows r
LEFT JOIN dim_carrier_history h ON h.carrier_id = r.carrier_id AND r.day >= valid_from
                               AND r.day <= coalesce(valid_to, r.day)
GROUP BY ALL
