SELECT count(*) AS value
FROM damages JOIN units USING (crash_id)
WHERE damaged_property = 'NONE'
  AND fin_resp_type_id IN
    ('INSURANCE BINDER', 'LIABILITY INSURANCE POLICY', 'PROOF OF LIABILITY INSURANCE')
  AND list_has_any(
    [veh_dmag_scl_1_id, veh_dmag_scl_2_id], ['DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST']
  )
