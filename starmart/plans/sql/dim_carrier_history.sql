SELECT * FROM dim_carrier_history
