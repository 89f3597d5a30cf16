WITH severe AS (
  SELECT crash_id, count(DISTINCT unit_nbr) AS severe_units
  FROM units
  WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL
    AND fin_resp_type_id IN
      ('INSURANCE BINDER', 'LIABILITY INSURANCE POLICY', 'PROOF OF LIABILITY INSURANCE')
    AND list_has_any(
      [veh_dmag_scl_1_id, veh_dmag_scl_2_id], ['DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST']
    )
  GROUP BY 1
)
SELECT *,
  EXISTS (
    SELECT 1 FROM damages d WHERE d.crash_id = s.crash_id AND damaged_property = 'NONE'
  ) AS none_recorded
FROM severe s
WHERE NOT EXISTS (
  SELECT 1 FROM damages d WHERE d.crash_id = s.crash_id AND damaged_property <> 'NONE'
)
