SELECT crash_id, unit_nbr, prsn_nbr, prsn_type_id, prsn_gndr_id, prsn_injry_sev_id, prsn_airbag_id,
  prsn_ethnicity_id, drvr_lic_type_id, drvr_zip, veh_make_id, veh_body_styl_id, veh_hnr_fl,
  tot_injry_cnt::BIGINT + death_cnt AS casualties
FROM primary_person JOIN units USING (crash_id, unit_nbr)
