SELECT crash_id, unit_nbr, prsn_nbr, charge FROM charges WHERE charge LIKE '%SPEED%'
