WITH pairs AS (
  SELECT veh_make_id, veh_dmag_scl_1_id,
    prsn_airbag_id = 'NOT DEPLOYED' AS exposed, prsn_injry_sev_id = 'KILLED' AS killed
  FROM primary_person JOIN units USING (crash_id, unit_nbr)
  WHERE prsn_type_id = 'DRIVER' AND prsn_injry_sev_id IS NOT NULL AND veh_make_id IS NOT NULL
    AND (prsn_airbag_id = 'NOT DEPLOYED' OR prsn_airbag_id LIKE 'DEPLOYED%')
), strata AS (
  SELECT veh_make_id, count(*) AS n,
    count(*) FILTER (exposed AND killed) AS a,
    count(*) FILTER (exposed AND NOT killed) AS b,
    count(*) FILTER (NOT exposed AND killed) AS c,
    count(*) FILTER (NOT exposed AND NOT killed) AS d
  FROM pairs
  GROUP BY veh_make_id, veh_dmag_scl_1_id
)
SELECT veh_make_id, sum(n)::BIGINT AS pair_count,
  sum(a * d / n) / nullif(sum(b * c / n), 0) AS odds_ratio
FROM strata
GROUP BY 1
