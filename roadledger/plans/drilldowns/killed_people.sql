SELECT crash_id, unit_nbr, prsn_nbr, prsn_type_id, prsn_gndr_id, prsn_airbag_id
FROM primary_person
WHERE prsn_injry_sev_id = 'KILLED'
