SELECT crash_id, unit_nbr,
  bool_or(drvr_lic_type_id IN ('COMMERCIAL DRIVER LIC.', 'DRIVER LICENSE')) IS TRUE AS licensed,
  count(on_file) > 0 AS endorsements_on_file
FROM units
JOIN primary_person USING (crash_id, unit_nbr)
LEFT JOIN (SELECT *, true AS on_file FROM endorsements) USING (crash_id, unit_nbr)
WHERE veh_body_styl_id LIKE '%MOTORCYCLE%' AND prsn_type_id LIKE 'DRIVER%'
GROUP BY 1, 2
HAVING count(*) FILTER (drvr_lic_endors_id = 'MOTORCYCLE') = 0
