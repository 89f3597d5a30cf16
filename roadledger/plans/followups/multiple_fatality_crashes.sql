SELECT crash_id,
  count(DISTINCT (unit_nbr, prsn_nbr)) AS killed,
  count(DISTINCT (unit_nbr, prsn_nbr)) FILTER (prsn_gndr_id = 'MALE') AS males_killed,
  count(DISTINCT (unit_nbr, prsn_nbr)) FILTER (prsn_type_id LIKE 'DRIVER%') AS drivers_killed
FROM primary_person
WHERE prsn_injry_sev_id = 'KILLED'
  AND crash_id IS NOT NULL AND unit_nbr IS NOT NULL AND prsn_nbr IS NOT NULL
GROUP BY 1
HAVING killed >= 2
