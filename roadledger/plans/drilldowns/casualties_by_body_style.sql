SELECT veh_body_styl_id AS body_style,
  coalesce(sum(tot_injry_cnt), 0)::BIGINT AS injuries,
  coalesce(sum(death_cnt), 0)::BIGINT AS deaths
FROM units
GROUP BY 1
