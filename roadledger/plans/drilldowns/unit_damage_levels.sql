SELECT crash_id, unit_nbr, veh_dmag_scl_1_id, veh_dmag_scl_2_id,
  greatest(
    CASE WHEN veh_dmag_scl_1_id = 'NO DAMAGE' THEN 0
      ELSE TRY_CAST(regexp_extract(veh_dmag_scl_1_id, '^DAMAGED ([0-9])', 1) AS INT) END,
    CASE WHEN veh_dmag_scl_2_id = 'NO DAMAGE' THEN 0
      ELSE TRY_CAST(regexp_extract(veh_dmag_scl_2_id, '^DAMAGED ([0-9])', 1) AS INT) END
  ) AS damage_level
FROM units
