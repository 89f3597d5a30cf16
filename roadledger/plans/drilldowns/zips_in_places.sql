SELECT drvr_zip, count(*) AS count
FROM primary_person
WHERE drvr_zip IS NOT NULL
GROUP BY 1
ORDER BY 2 DESC, 1
LIMIT 3 OFFSET 2
