SELECT veh_make_id, veh_body_styl_id, count(*) AS count FROM units GROUP BY 1, 2
