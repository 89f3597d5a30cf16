SELECT drvr_lic_type_id,
  count(DISTINCT (crash_id, unit_nbr)) AS unit_count,
  count(DISTINCT (crash_id, unit_nbr)) FILTER (veh_hnr_fl = 'Y') AS hit_and_run_units,
  hit_and_run_units / unit_count AS hit_and_run_rate
FROM primary_person JOIN units USING (crash_id, unit_nbr)
WHERE prsn_type_id LIKE 'DRIVER%'
GROUP BY 1
