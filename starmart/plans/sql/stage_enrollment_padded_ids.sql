SELECT period,
       CASE WHEN length(carrier_id) < 6 THEN lpad(carrier_id, 6, '0') ELSE carrier_id END AS carrier_id,
       plan_code, city_code, city, state, lives
FROM stage_enrollment
