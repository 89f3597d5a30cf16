SELECT crash_id, unit_nbr,
  veh_lic_state_id,
  TRY_CAST(regexp_extract(veh_lic_state_id, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INT) AS state_code,
  veh_color_id,
  TRY_CAST(regexp_extract(veh_color_id, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INT) AS color_code
FROM units
