SELECT count(*) AS value
FROM (
  SELECT crash_id
  FROM primary_person
  WHERE prsn_gndr_id = 'MALE' AND prsn_injry_sev_id = 'KILLED'
  GROUP BY crash_id
  HAVING count(*) > 2
)
