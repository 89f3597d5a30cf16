SELECT crash_id, veh_make_id, count(*) AS matches
FROM charges JOIN primary_person USING (crash_id) JOIN units USING (crash_id)
WHERE charge LIKE '%SPEED%' AND drvr_lic_type_id IN ('COMMERCIAL DRIVER LIC.', 'DRIVER LICENSE')
GROUP BY ALL
