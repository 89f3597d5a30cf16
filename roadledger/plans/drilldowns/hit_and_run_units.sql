SELECT DISTINCT crash_id, unit_nbr FROM units WHERE veh_hnr_fl = 'Y'
