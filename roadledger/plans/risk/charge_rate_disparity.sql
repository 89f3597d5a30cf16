WITH circumstances AS (
  SELECT crash_id, unit_nbr, bool_or(veh_hnr_fl = 'Y') IS TRUE AS fled,
    list_sort(list(DISTINCT factor) FILTER (factor NOT IN ('NA', 'NONE'))) AS factors
  FROM (
    SELECT *, unnest([contrib_factr_1_id, contrib_factr_2_id, contrib_factr_p1_id]) AS factor
    FROM units
  )
  GROUP BY crash_id, unit_nbr
), motorists AS (
  SELECT crash_id, unit_nbr, min(prsn_ethnicity_id) AS prsn_ethnicity_id,
    min(prsn_gndr_id) AS prsn_gndr_id, (count(c.prsn_nbr) > 0)::INT AS charged
  FROM primary_person LEFT JOIN charges c USING (crash_id, unit_nbr, prsn_nbr)
  WHERE prsn_type_id LIKE 'DRIVER%' AND prsn_nbr IS NOT NULL
  GROUP BY crash_id, unit_nbr, prsn_nbr
), compared AS (
  SELECT *, avg(charged) OVER (PARTITION BY factors, fled) AS expected
  FROM motorists JOIN circumstances USING (crash_id, unit_nbr)
)
SELECT prsn_ethnicity_id, prsn_gndr_id, count(*) AS drivers,
  sum(charged)::BIGINT AS charged_drivers, sum(expected) AS expected_charged,
  charged_drivers / nullif(expected_charged, 0) AS charge_ratio
FROM compared
GROUP BY 1, 2
