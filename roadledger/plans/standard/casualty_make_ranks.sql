SELECT veh_make_id, sum(tot_injry_cnt::BIGINT + death_cnt)::BIGINT AS total_injry_and_death_sum
FROM units
WHERE veh_make_id NOT IN ('NA', 'OTHER (EXPLAIN IN NARRATIVE)')
GROUP BY 1
ORDER BY 2 DESC NULLS LAST, 1
LIMIT 3 OFFSET 2
