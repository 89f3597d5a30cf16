SELECT drvr_lic_state_id, count(*) AS count
FROM primary_person
WHERE prsn_gndr_id <> 'FEMALE' AND drvr_lic_state_id <> 'Other'
GROUP BY 1
ORDER BY 2 DESC, 1
LIMIT 1
