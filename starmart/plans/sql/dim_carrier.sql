SELECT carrier_sk, carrier_id, legal_name, trade_name, modality, hq_city, hq_state, carrier_group
FROM dim_carrier
