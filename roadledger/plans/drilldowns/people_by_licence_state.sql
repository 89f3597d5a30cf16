SELECT drvr_lic_state_id, count(*) AS count FROM primary_person GROUP BY 1
