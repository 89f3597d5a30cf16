SELECT veh_make_id, count(DISTINCT (crash_id, unit_nbr)) AS unit_count
FROM units
WHERE unit_nbr IS NOT NULL
  AND veh_make_id NOT IN ('NA', 'OTHER (EXPLAIN IN NARRATIVE)')
  AND crash_id IN (
    SELECT crash_id FROM primary_person
    WHERE prsn_type_id = 'DRIVER' AND prsn_injry_sev_id = 'KILLED'
      AND prsn_airbag_id = 'NOT DEPLOYED'
  )
GROUP BY 1
ORDER BY 2 DESC, 1
LIMIT 5
