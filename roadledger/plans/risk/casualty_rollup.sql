SELECT
  (3 - grouping(veh_lic_state_id) - grouping(veh_make_id) - grouping(veh_body_styl_id))::INT
    AS depth,
  veh_lic_state_id, veh_make_id, veh_body_styl_id, count(*) AS unit_rows,
  coalesce(sum(tot_injry_cnt), 0)::BIGINT AS injuries,
  coalesce(sum(death_cnt), 0)::BIGINT AS deaths
FROM units
GROUP BY ROLLUP (veh_lic_state_id, veh_make_id, veh_body_styl_id)
HAVING count(*) > 0
