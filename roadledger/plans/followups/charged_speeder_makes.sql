WITH colours AS (
  SELECT veh_color_id
  FROM units
  WHERE NOT regexp_full_match(veh_color_id, 'NA|[0-9]+')
  GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10
), states AS (
  SELECT veh_lic_state_id
  FROM (SELECT DISTINCT crash_id, unit_nbr, veh_lic_state_id FROM units)
  JOIN charges USING (crash_id, unit_nbr)
  WHERE NOT regexp_full_match(veh_lic_state_id, 'NA|[0-9]+')
  GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 25
)
SELECT veh_make_id, count(DISTINCT (crash_id, unit_nbr)) AS unit_count
FROM units JOIN charges USING (crash_id, unit_nbr) JOIN primary_person USING (crash_id, unit_nbr)
WHERE veh_make_id IS NOT NULL
  AND veh_color_id IN (SELECT * FROM colours)
  AND veh_lic_state_id IN (SELECT * FROM states)
  AND charge LIKE '%SPEED%'
  AND prsn_type_id LIKE 'DRIVER%'
  AND drvr_lic_type_id IN ('COMMERCIAL DRIVER LIC.', 'DRIVER LICENSE')
GROUP BY 1
ORDER BY 2 DESC, 1
LIMIT 5
