SELECT drvr_lic_state_id,
  row_number() OVER (PARTITION BY drvr_lic_state_id ORDER BY count(*) DESC, charge)::INT AS place,
  charge, count(*) AS charge_rows
FROM charges
JOIN (SELECT DISTINCT crash_id, unit_nbr, prsn_nbr, drvr_lic_state_id FROM primary_person)
  USING (crash_id, unit_nbr, prsn_nbr)
WHERE charge IS NOT NULL AND drvr_lic_state_id IS NOT NULL
GROUP BY drvr_lic_state_id, charge
QUALIFY place <= 3
