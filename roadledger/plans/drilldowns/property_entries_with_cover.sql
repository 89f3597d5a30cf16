SELECT crash_id, damaged_property = 'NONE' AS no_property, fin_resp_type_id, count(*) AS matches
FROM damages JOIN units USING (crash_id)
GROUP BY ALL
