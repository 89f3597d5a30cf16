SELECT veh_body_styl_id,
  count(DISTINCT (u.crash_id, u.unit_nbr)) AS unit_count,
  count(DISTINCT (u.crash_id, u.unit_nbr)) FILTER (c.crash_id IS NOT NULL) AS charged_units
FROM units u LEFT JOIN charges c ON u.crash_id = c.crash_id AND u.unit_nbr = c.unit_nbr
WHERE veh_body_styl_id LIKE '%MOTORCYCLE%' AND u.crash_id IS NOT NULL AND u.unit_nbr IS NOT NULL
GROUP BY 1
