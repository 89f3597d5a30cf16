SELECT veh_make_id, veh_body_styl_id, count(*) AS count,
  row_number() OVER (
    PARTITION BY veh_make_id ORDER BY count(*) DESC, veh_body_styl_id NULLS LAST
  )::INT AS place
FROM units
GROUP BY 1, 2
QUALIFY place = 1
