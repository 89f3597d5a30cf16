SELECT * EXCLUDE (prsn_gndr_id, prsn_ethnicity_id, prsn_age, drvr_zip, received_ts)
FROM primary_person
