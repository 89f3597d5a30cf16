SELECT crash_id, count(*) AS count
FROM units
WHERE crash_id IS NOT NULL
GROUP BY 1
HAVING count(*) BETWEEN 3 AND 5
