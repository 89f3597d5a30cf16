SELECT drvr_zip, count(*) AS count, row_number() OVER (ORDER BY count(*) DESC, drvr_zip) AS place
FROM primary_person
WHERE drvr_zip IS NOT NULL
GROUP BY 1
