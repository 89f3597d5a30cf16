SELECT crash_id, unit_nbr, prsn_nbr, drvr_lic_type_id
FROM primary_person
WHERE drvr_lic_type_id IN ('COMMERCIAL DRIVER LIC.', 'DRIVER LICENSE')
