SELECT crash_id, unit_nbr, veh_make_id, tot_injry_cnt, death_cnt,
  tot_injry_cnt::BIGINT + death_cnt AS casualties
FROM units
