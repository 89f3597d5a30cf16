SELECT crash_id, unit_nbr, prsn_nbr, drvr_lic_state_id, drvr_zip
FROM primary_person
WHERE drvr_zip IS NULL
