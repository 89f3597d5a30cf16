SELECT crash_id, unit_nbr, prsn_injry_sev_id, veh_make_id, count(*) AS matches
FROM primary_person JOIN units USING (crash_id, unit_nbr)
GROUP BY ALL
