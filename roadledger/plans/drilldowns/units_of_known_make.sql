SELECT crash_id, unit_nbr, veh_make_id
FROM units
WHERE veh_make_id NOT IN ('NA', 'OTHER (EXPLAIN IN NARRATIVE)')
