SELECT crash_id, unit_nbr, fin_resp_type_id, veh_dmag_scl_1_id, veh_dmag_scl_2_id
FROM units
WHERE fin_resp_type_id IN
  ('INSURANCE BINDER', 'LIABILITY INSURANCE POLICY', 'PROOF OF LIABILITY INSURANCE')
  AND list_has_any(
    [veh_dmag_scl_1_id, veh_dmag_scl_2_id], ['DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST']
  )
