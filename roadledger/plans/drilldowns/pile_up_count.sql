SELECT count(crash_id) AS value FROM (SELECT crash_id FROM units GROUP BY 1 HAVING count(*) > 2)
