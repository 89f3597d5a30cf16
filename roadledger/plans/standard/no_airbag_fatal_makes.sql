SELECT veh_make_id, count(*) AS count
FROM primary_person JOIN units USING (crash_id, unit_nbr)
WHERE prsn_type_id = 'DRIVER' AND prsn_injry_sev_id = 'KILLED' AND prsn_airbag_id = 'NOT DEPLOYED'
  AND veh_make_id NOT IN ('NA', 'OTHER (EXPLAIN IN NARRATIVE)')
GROUP BY 1
ORDER BY 2 DESC, 1
LIMIT 5
