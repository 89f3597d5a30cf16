WITH counters AS (
  SELECT crash_id, sum(deaths)::BIGINT AS deaths
  FROM (
    SELECT crash_id, max(death_cnt) AS deaths
    FROM units WHERE unit_nbr IS NOT NULL GROUP BY crash_id, unit_nbr
  )
  GROUP BY 1
), people AS (
  SELECT crash_id, count(DISTINCT (unit_nbr, prsn_nbr)) AS killed
  FROM primary_person WHERE unit_nbr IS NOT NULL AND prsn_injry_sev_id = 'KILLED'
  GROUP BY 1
)
SELECT crash_id, coalesce(deaths, 0) AS counted_deaths, coalesce(killed, 0) AS killed_people,
  counted_deaths - killed_people AS difference
FROM counters FULL JOIN people USING (crash_id)
WHERE crash_id IS NOT NULL AND difference <> 0
