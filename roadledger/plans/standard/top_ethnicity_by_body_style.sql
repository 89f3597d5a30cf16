SELECT veh_body_styl_id, prsn_ethnicity_id, count(*) AS count
FROM primary_person JOIN units USING (crash_id, unit_nbr)
WHERE prsn_ethnicity_id NOT IN ('NA', 'UNKNOWN')
  AND veh_body_styl_id NOT IN ('NA', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)', 'UNKNOWN')
GROUP BY 1, 2
QUALIFY row_number() OVER (
  PARTITION BY veh_body_styl_id ORDER BY count(*) DESC, prsn_ethnicity_id
) = 1
