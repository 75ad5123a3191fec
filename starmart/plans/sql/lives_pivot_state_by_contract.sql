SELECT state,
       CAST(sum(lives) FILTER (WHERE contract_type = 'Individual ou familiar') AS BIGINT) AS individual,
       CAST(sum(lives) FILTER (WHERE contract_type = 'Coletivo empresarial') AS BIGINT) AS corporate,
       CAST(sum(lives) FILTER (WHERE contract_type = 'Coletivo por adesão') AS BIGINT) AS affinity,
       CAST(sum(lives) FILTER (WHERE contract_type = 'Não Informado') AS BIGINT) AS not_informed,
       CAST(sum(lives) FILTER (WHERE contract_type NOT IN ('Individual ou familiar', 'Coletivo empresarial',
                                                           'Coletivo por adesão', 'Não Informado')) AS BIGINT) AS other_types
FROM enrollment_rows GROUP BY state
