SELECT * FROM stage_enrollment
