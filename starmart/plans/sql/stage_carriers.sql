SELECT * FROM stage_carriers
