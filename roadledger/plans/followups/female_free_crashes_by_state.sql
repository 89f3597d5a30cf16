SELECT drvr_lic_state_id, count(DISTINCT crash_id) AS crashes,
  rank() OVER (ORDER BY count(DISTINCT crash_id) DESC) AS place
FROM primary_person p
WHERE crash_id IS NOT NULL AND drvr_lic_state_id <> 'Other'
  AND NOT EXISTS (
    SELECT 1 FROM primary_person f WHERE f.crash_id = p.crash_id AND f.prsn_gndr_id = 'FEMALE'
  )
GROUP BY 1
