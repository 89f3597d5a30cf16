SELECT prsn_airbag_id, prsn_rest_id,
  count(*) FILTER (prsn_injry_sev_id = 'KILLED') AS killed,
  count(*) FILTER (prsn_injry_sev_id = 'SERIOUS INJURY') AS serious,
  count(*) FILTER (prsn_injry_sev_id = 'MINOR INJURY') AS minor,
  count(*) FILTER (prsn_injry_sev_id = 'POSSIBLE INJURY') AS possible,
  count(*) FILTER (prsn_injry_sev_id = 'NOT INJURED') AS not_injured,
  count(*) - killed - serious - minor - possible - not_injured AS unclassified
FROM primary_person
GROUP BY 1, 2
