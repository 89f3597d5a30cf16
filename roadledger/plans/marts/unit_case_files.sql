SELECT crash_id, unit_nbr,
  list_sort(list_distinct(list(charge))) AS charge_list,
  list_sort(list_distinct(list(drvr_lic_endors_id))) AS endorsement_list,
  list_sort(list_distinct(list(drvr_lic_restric_id))) AS restriction_list
FROM (SELECT DISTINCT crash_id, unit_nbr FROM units)
LEFT JOIN (SELECT DISTINCT crash_id, unit_nbr, charge FROM charges) USING (crash_id, unit_nbr)
LEFT JOIN (SELECT DISTINCT * FROM endorsements) USING (crash_id, unit_nbr)
LEFT JOIN (SELECT DISTINCT * FROM restrictions) USING (crash_id, unit_nbr)
WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL
GROUP BY 1, 2
