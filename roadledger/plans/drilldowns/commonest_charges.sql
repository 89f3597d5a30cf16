SELECT charge, count(*) AS count
FROM charges
WHERE charge IS NOT NULL
GROUP BY 1
ORDER BY 2 DESC, 1
LIMIT 10
