SELECT count(*) AS value FROM units WHERE veh_body_styl_id LIKE '%MOTORCYCLE%'
