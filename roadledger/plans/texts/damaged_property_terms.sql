WITH mentions AS (
  SELECT crash_id,
    unnest(list_distinct(regexp_extract_all(upper(damaged_property), '\pL{3,}'))) AS term
  FROM damages
  WHERE damaged_property <> 'NONE'
)
SELECT term, count(*) AS damage_rows, count(DISTINCT crash_id) AS crashes,
  count(DISTINCT crash_id) FILTER (
    crash_id IN (SELECT crash_id FROM units WHERE death_cnt > 0)
  ) AS fatal_crashes
FROM mentions
GROUP BY 1
