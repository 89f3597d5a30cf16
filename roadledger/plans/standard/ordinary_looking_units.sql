WITH states AS (
  SELECT veh_lic_state_id AS label FROM units GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 25
), colours AS (
  SELECT veh_color_id AS label FROM units GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10
)
SELECT crash_id, unit_nbr, veh_make_id, veh_lic_state_id, veh_color_id
FROM units
WHERE veh_lic_state_id IN (SELECT label FROM states)
  AND veh_color_id IN (SELECT label FROM colours)
  AND TRY_CAST(regexp_extract(veh_lic_state_id, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INT) IS NULL
  AND TRY_CAST(regexp_extract(veh_color_id, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INT) IS NULL
