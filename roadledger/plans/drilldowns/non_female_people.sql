SELECT crash_id, unit_nbr, prsn_nbr, prsn_gndr_id, drvr_lic_state_id
FROM primary_person
WHERE prsn_gndr_id <> 'FEMALE'
