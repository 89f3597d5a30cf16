SELECT veh_body_styl_id, prsn_ethnicity_id, count(*) AS pair_count,
  count(*) / sum(count(*)) OVER (PARTITION BY veh_body_styl_id) AS share,
  rank() OVER (PARTITION BY veh_body_styl_id ORDER BY count(*) DESC) AS place
FROM primary_person JOIN units USING (crash_id, unit_nbr)
WHERE prsn_ethnicity_id NOT IN ('NA', 'UNKNOWN')
GROUP BY 1, 2
